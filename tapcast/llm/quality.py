"""Rule-based quality filtering of documents and their source hosts.

The rules flag low-quality pages, and the host failure rate catches pages that the rules miss.
Rates are shrunk towards a beta prior fitted across all hosts, so a small host is not rejected over a
few bad pages. Uses only built-in Spark functions, and evaluation does not shuffle text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapcast.functions.columns import evaluate_once
from tapcast.llm.frames import ensure_parallelism, materialize, text_or_empty
from tapcast.operators.skew import look_up

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Lower and upper bounds on the prior strength, as an equivalent number of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds and the smoothed failure rate above which a host is rejected."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.6

    def base_failed(self) -> Column:
        """Return whether a document is too short or too repetitive."""
        num_words = F.col("n_words")
        return (num_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_word_percent * num_words
        )

    def failed(self) -> Column:
        num_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbols_per_100_words * num_words)
            | (
                100 * F.col("n_dup_lines")
                > self.max_dup_line_percent * F.col("n_lines")
            )
            | ~F.col("word_chars").between(
                min_length * num_words, max_length * num_words
            )
        )


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `host`, text statistics and quality results for each input row.

    The statistics are `n_words`, `word_chars`, `n_symbols`, `n_lines` (non-blank), `n_dup_lines` (duplicates
    of an earlier line) and `n_repeat_words` (words in a trigram that occurs more than once). The results
    are `base_failed`, `failed` (any rule), `host_failure_rate`, `host_rejected` and `kept`.

    `host_col` may contain hostnames or URLs. Rows with a null host are evaluated on their text alone.
    Null or empty text has no words and fails. Duplicate rows and rows with a null id are counted as usual.
    """
    return _with_quality_flags(
        docs, F.col("doc_id"), host_col, rules
    ).withColumnRenamed("carried", "doc_id")


def filter_by_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, with all their original columns."""
    join_key = F.struct(
        "doc_id", F.xxhash64(text_or_empty(), host_col).alias("digest")
    ).alias("carried")
    rejected_df = _with_quality_flags(docs, join_key, host_col, rules).filter(
        "NOT kept"
    )
    return (
        docs.select(join_key, F.struct("*").alias("row"))
        .join(rejected_df, "carried", "anti")
        .select("row.*")
    )


def evaluate_hosts(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate per-document (host, failed) rows into per-host (host, host_failure_rate, host_rejected).

    A host is rejected if its smoothed rate exceeds the threshold and is more than two standard deviations
    above the prior mean. A uniformly low-quality corpus therefore keeps its good documents.
    """
    host_stats = materialize(
        doc_results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior_mean, prior_strength = _fit_prior(host_stats)
    weight = F.col("documents") + prior_strength
    rate = (F.col("failures") + prior_mean * prior_strength) / weight
    is_rejected = (rate > max_failure_rate) & (
        rate - 2 * F.sqrt(rate * (1 - rate) / (weight + 1)) > prior_mean
    )
    return host_stats.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def _fit_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) by the method of moments, weighting all hosts equally."""
    rate = F.col("failures") / F.col("documents")
    mean, variance, noise = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    if not variance or noise == 1:
        return mean or 0.0, _STRONGEST_PRIOR
    # Intraclass correlation: the between-host variation not explained by sampling noise.
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _with_quality_flags(
    docs: DataFrame, row_key: Column, host_col: str, rules: QualityRules
) -> DataFrame:
    texts = docs.select(
        row_key.alias("carried"),
        _extract_domain(F.col(host_col)).alias("host"),
        text_or_empty().alias("text"),
    )
    text_stats = materialize(_compute_text_stats(ensure_parallelism(texts)))
    doc_results = text_stats.withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.failed()}
    )
    is_host_rejected = F.coalesce("host_rejected", F.lit(False))
    host_results = evaluate_hosts(doc_results, rules.max_host_failure_rate)
    return look_up(doc_results, host_results, ["host"], row_weight=4).select(
        *doc_results.columns,
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
        (~F.col("failed") & ~is_host_rejected).alias("kept"),
    )


def _extract_domain(source: Column) -> Column:
    source = source.cast("string")
    host = F.when(
        source.contains("://"), F.try_parse_url(source, F.lit("HOST"))
    ).otherwise(source)
    return F.regexp_replace(F.lower(host), r"\Awww\.", "")


def _compute_text_stats(texts: DataFrame) -> DataFrame:
    lines = F.filter(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
    )
    tokenized_df = texts.select(
        "carried",
        "host",
        evaluate_once(
            F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words"),
            lines.alias("lines"),
            F.regexp_count("text", F.lit(_SYMBOL_PATTERN)).alias("symbols"),
        ),
    )
    with_position_bits = tokenized_df.select(
        "*", evaluate_once(F.length(F.bin(F.size("words"))).alias("place_bits"))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(),
    }
    return with_position_bits.select(
        "*", evaluate_once(_sorted_windows().alias("windows"))
    ).select(
        "carried",
        "host",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def _sorted_windows() -> Column:
    """Return sorted trigram keys (hash in the high bits, position in the low bits), so equal trigrams are adjacent."""
    words = F.col("words")

    def encode_window(word: Column, pos: Column) -> Column:
        shifted_hash = F.call_function(
            "shiftleft",
            F.xxhash64(word, words[pos + 1], words[pos + 2]),
            F.col("place_bits"),
        )
        # Arrays with non-nullable elements are sorted as primitives, which is several times faster.
        return F.coalesce(shifted_hash.bitwiseOR(pos), F.lit(0))

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), encode_window
        )
    )


def _words_in_repeated_windows() -> Column:
    words, windows = F.col("words"), F.col("windows")
    position_mask = F.expr("shiftleft(1L, place_bits) - 1")

    def get_repeated_positions(window: Column, index: Column) -> Column:
        previous = windows[index - 1]
        starts = [
            key.bitwiseAND(position_mask).cast("int") for key in (window, previous)
        ]
        current_positions, previous_positions = (
            [start, start + 1, start + 2] for start in starts
        )
        is_repeated = (index > 0) & (
            window.bitwiseOR(position_mask) == previous.bitwiseOR(position_mask)
        )
        for current_pos, previous_pos in zip(current_positions, previous_positions):
            is_repeated &= words[current_pos] == words[previous_pos]
        return F.when(is_repeated, F.array(*current_positions, *previous_positions))

    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(windows, get_repeated_positions)))
        )
    )
