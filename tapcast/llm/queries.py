"""Queries that run the text operators on a directory of tables with production settings.

Every query takes (spark, tables). For operators that produce text, spans or files, the query returns
counts and digests of the output, which is enough to audit a run or compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast.functions.columns import evaluate_once
from tapcast.llm import (
    contamination,
    jaccard,
    language_model,
    line_templates,
    ngram_counts,
    packing,
    pii,
    quality,
    suffix_dedup,
    token_files,
    warc,
)
from tapcast.llm.frames import materialize_with_cleanup
from tapcast.llm.tokens import get_vocabulary_path
from tapcast.operators.skew import HotKeys
from tapcast.sources.scratch import new_intermediate_path
from tapcast.sources.tables import table_path

_CORE_KINDS = ("email", "ip", "card", "phone")


def load(spark: SparkSession, tables: str, table_name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables, table_name))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document; return removal counts and a digest of the rest."""
    return suffix_dedup.remove_duplicate_substrings(
        load(spark, tables), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
        ).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def boilerplate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines whose template occurs in at least ten distinct documents."""
    return line_templates.remove_boilerplate(load(spark, tables)).drop("row")


def harmonic_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position and checksum of each piece."""
    return build_piece_report(
        packing.pack_documents(
            load(spark, tables), get_vocabulary_path("byte_bpe_50k.json"), end_id=1
        )
    )


def build_piece_report(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece, with the CRC-32 of its token ids in the sequence."""

    def with_checksum(piece: Column) -> Column:
        byte_offset, byte_length = (
            (piece[field] * packing.ID_BYTES).cast("int")
            for field in ("offset", "length")
        )
        return piece.withField(
            "ids_crc32", F.crc32(F.substring("ids", byte_offset + 1, byte_length))
        )

    pieces = sequences.select(
        "sequence_id", "size_class", F.inline(F.transform("pieces", with_checksum))
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def kneser_ney_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train a trigram model on 90% of the documents and score all documents."""
    docs = load(spark, tables)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = ngram_counts.train(
        docs.filter(~is_held_out), new_intermediate_path(spark, "language-model")
    )
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item's five-word shingles."""
    return contamination.flag_contaminated(
        load(spark, tables), load(spark, tables, "benchmark")
    )


def arrow_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write token ids to Arrow files, read them back, and return a summary row per document."""
    output_dir = new_intermediate_path(spark, "tokens")
    token_files.write_token_files(
        load(spark, tables),
        output_dir,
        get_vocabulary_path("word_bpe_49k.json"),
        end_id=2,
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def host_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Compute quality metrics and mark a document as kept if it passes the rules and its source is not rejected."""
    evaluated = quality.evaluate_quality(load(spark, tables))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *[name for name in evaluated.columns if name not in leading_cols]
    )


def warc_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Write pages to WARC archives, deduplicating large payloads, then read back one summary row per capture."""
    output_dir = new_intermediate_path(spark, "archives")
    warc.write_archives(load(spark, tables, "pages"), output_dir)
    parsed_page_id = F.regexp_extract(
        F.col("payload").cast("string"), r"page-id: (\S+)", 1
    ).try_cast("long")
    records = warc.read_records(spark, output_dir).select(
        "record_id",
        "record_type",
        "target_uri",
        "concurrent_to",
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha1("payload")).alias(
            "payload_digest"
        ),
        F.when(F.col("record_type") == "metadata", parsed_page_id).alias("page_id"),
    )
    payload_record = F.coalesce("original", "response")
    report_cols = [
        F.get("metadata.page_id", 0).alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        payload_record["record_id"].alias("stored_as"),
        "capture_id",
        F.col("request.target_uri").alias("requested_uri"),
    ]
    captures = materialize_with_cleanup(
        spark, lambda: warc.assemble_captures(records).select(*report_cols)
    )
    stored_pages = captures.select(
        F.col("capture_id").alias("stored_as"), F.col("page_id").alias("stored_page")
    )
    refers_to = F.when(
        F.col("stored_as") != F.col("capture_id"), F.col("stored_page")
    ).alias("refers_to")
    return (
        HotKeys.of(captures, ["stored_as"])
        .look_up(captures, stored_pages)
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            refers_to,
            "capture_id",
            "requested_uri",
        )
    )


def jaccard_components(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard.similarity_components(
        load(spark, tables), jaccard.SimilaritySettings(words=3, percent=90)
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Count email addresses, IP addresses, card numbers and phone numbers per document, and list all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    detections = pii.detect_pii(load(spark, tables)).select(
        "doc_id", evaluate_once(F.col("spans").alias("found"))
    )
    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _CORE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*_CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )
