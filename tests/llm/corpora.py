"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast.sources.tables import create_local_dataframe

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "host",
    "words",
    "kept",
    "carried",
    "spans",
    "bucket",
    "start",
    "ids",
    "line",
    "score",
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, vocabulary: int = 3000, line_words: int = 0
) -> str:
    """Generate random alphabetic words, with a newline every `line_words` words if specified."""
    rng = random.Random(seed)
    words = [
        "".join(
            "aeiklnéstü"[int(digit)] for digit in str(7 * rng.randrange(vocabulary))
        )
        for _ in range(num_words)
    ]
    step = line_words or num_words or 1
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.getrandbits(32), 1, 10**9)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, unusual characters, duplicates (text, row, id) and a null id."""
    normal_text = generate_text(1, 120, line_words=15)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n\x0b\x0c "),
        (4, normal_text),
        (4, normal_text),
        (5, normal_text),
        (6, generate_text(2, 70)),
        (6, generate_text(3, 90)),
        (None, generate_text(4, 60)),
        (-7, "One"),
        (8, "ÄB Äb äb x  y 😀😀 \x00 日本語 é  <|endoftext|>\r\nİ ΟΔΟΣ it's"),
        (9, generate_text(5, 30_000, line_words=400)),
        (10, "a" * 20_000),
        (2**62, "ab " * 3000),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding an often-null source and columns with conflicting names."""
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string"
    ).repartition(num_partitions)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return docs_df.withColumns(
        {"source": F.when(F.col("doc_id") % 2 == 0, "even"), **extra_columns}
    )


def read_sample_rows(
    data_dir: str,
    name: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )
