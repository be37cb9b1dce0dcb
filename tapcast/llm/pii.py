"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust their scores.

Uses only row-level built-in Spark functions, so detection needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapcast.llm.frames import ensure_parallelism, text_or_empty

CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, -0.15
# Context words that usually indicate a number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """A PII type with its regex, match validator, base score and the context words that boost the score."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: Sequence[str]


def passes_luhn(number: Column) -> Column:
    terms = F.transform(
        F.reverse(_extract_digits(number)),
        lambda digit, index: F.when(index % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return _array_sum(terms) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""
    rearranged = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    chars = F.regexp_extract_all(rearranged, F.lit("[0-9A-Z]"), 0)
    number = F.array_join(F.transform(chars, lambda char: F.conv(char, 36, 10)), "")
    return (
        F.aggregate(
            _extract_digits(number),
            F.lit(0),
            lambda remainder, digit: (10 * remainder + digit) % 97,
        )
        == 1
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(match: Column) -> Column:
    return F.size(_extract_digits(match)).between(12, 19) & passes_luhn(match)


def _is_phone(match: Column) -> Column:
    return F.size(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return F.length(F.replace(match, F.lit(" "))).between(15, 34) & passes_mod_97(match)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike(r"\A(?:000|666|9)|-00-|-0000")


def _is_routing_number(match: Column) -> Column:
    weights = F.array(F.lit(3), F.lit(7), F.lit(1))
    return (
        _array_sum(
            F.transform(
                _extract_digits(match), lambda digit, index: digit * weights[index % 3]
            )
        )
        % 10
        == 0
    )


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.9,
        ("contact", "email", "mail", "mailto"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip_address,
        0.7,
        ("address", "client", "host", "ip"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        _is_card,
        0.8,
        ("amex", "card", "credit", "mastercard", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: [0-9]{1,3})?)\b",
        _is_iban,
        0.8,
        ("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.35,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w.+-].)[0-9]{8}(?![\w-])",
        _is_routing_number,
        0.25,
        ("aba", "routing", "transit"),
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return an array of (start, end, kind, score), sorted by start and then by recognizer order.

    Offsets are zero-based, in code points, and end-exclusive. Each recognizer takes its leftmost non-overlapping
    matches; a match that fails validation is dropped and not retried. Spans of different kinds may overlap.
    """
    candidates = F.concat(
        *[
            _scored_matches(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        ]
    )
    return F.transform(
        F.sort_array(F.filter(candidates, lambda span: span["score"] >= min_score)),
        lambda span: span.dropFields("rank"),
    )


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return (doc_id, spans) for every input row, including duplicates and rows with a null id; see `pii_spans`.

    Null or empty text has no spans.
    """
    texts = ensure_parallelism(docs.select("doc_id", text_or_empty().alias("text")))
    return texts.select(
        "doc_id", pii_spans(F.col("text"), recognizers, min_score).alias("spans")
    )


def _scored_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return every match with its offsets and score. Matches that fail validation have a null score.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = matches[index]
            score = _let(
                _match_context(matches, gaps, index),
                lambda context: _score_match(recognizer, context),
            )
            return F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(recognizer.confirms(match), score).alias("score"),
            )

        steps = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(_let(steps, _prefix_sums), build_span)

    def spans_or_empty(matches: Column) -> Column:
        spans = _let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), spans_or_empty
    )


def _match_context(matches: Column, gaps: Column, index: Column) -> Column:
    """Return the context on both sides of a match, spanning at most one adjacent match of the same kind per side."""
    before = F.concat_ws(
        "", F.get(gaps, index - 1), F.get(matches, index - 1), gaps[index]
    )
    after = F.concat_ws(
        "", gaps[index + 1], F.get(matches, index + 1), F.get(gaps, index + 2)
    )
    return F.concat_ws(
        "\n",
        F.right(before, F.lit(CONTEXT_CHARACTERS)),
        F.left(after, F.lit(CONTEXT_CHARACTERS)),
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    score = F.lit(recognizer.score)
    for words, adjustment in (
        (recognizer.context, SUPPORT),
        (_NEGATIVE_CONTEXT_WORDS, DOUBT),
    ):
        if words:
            score += F.when(
                context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b"), adjustment
            ).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 2)


def _prefix_sums(steps: Column) -> Column:
    """Compute prefix sums of a non-empty array, in blocks of sqrt(n) because each append copies the array."""
    block_size = F.ceil(F.sqrt(F.size(steps))).cast("int")

    def accumulate(base: Column, values: Column) -> Column:
        initial = F.array(base).cast("array<int>")
        return F.aggregate(
            values,
            initial,
            lambda sums, value: F.concat(sums, F.array(F.element_at(sums, -1) + value)),
        )

    def scan_blocks(blocks: Column) -> Column:
        bases = F.slice(
            accumulate(F.lit(0), F.transform(blocks, _array_sum)), 1, F.size(blocks)
        )
        return F.flatten(
            F.zip_with(
                bases,
                blocks,
                lambda base, block: F.slice(accumulate(base, block), 2, block_size),
            )
        )

    block_starts = F.sequence(F.lit(1), F.size(steps), block_size)
    return _let(
        F.transform(block_starts, lambda start: F.slice(steps, start, block_size)),
        scan_blocks,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how many times `body` references it."""
    return F.transform(F.array(value), body)[0]


def _extract_digits(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9]"), 0).cast("array<int>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)
