"""Pipeline that turns raw documents into packed training sequences using the `tapcast.llm` operators.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory containing the
`documents` and `benchmark` tables. Every stage except the last preserves its input columns,
including any extra ones. The first stage drops null and empty texts, and the third drops duplicate
rows. An empty table passes through all stages and produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast.llm import contamination, jaccard, line_templates, packing, quality
from tapcast.llm.frames import materialize
from tapcast.llm.queries import load, build_piece_report
from tapcast.llm.tokens import get_vocabulary_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return quality.filter_by_quality(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that contain only boilerplate.

    The first document matching each template keeps its lines. Otherwise a heavily duplicated text
    would be removed from every copy.
    """
    cleaned_df = line_templates.remove_boilerplate(docs, keep_first=True)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        cleaned_df.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return jaccard.deduplicate_by_component(
        docs, jaccard.SimilaritySettings(words=5, percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens and return one row per piece."""
    return build_piece_report(
        packing.pack_documents(docs, get_vocabulary_path("byte_bpe_50k.json"), end_id=1)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
