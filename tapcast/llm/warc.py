"""Web archives (WARC 1.1): writing pages, reading records, and assembling the records of each capture.

Each record is a separate gzip member, as archive tools expect. Tasks stream their files,
so memory usage scales with the largest record rather than the file size.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapcast.llm.arrays import BATCH_BYTES, split_batches
from tapcast.llm.frames import ensure_parallelism, materialize, text_or_empty
from tapcast.llm.shipping import ship_package
from tapcast.llm.task_files import create_output_folder, create, open_file
from tapcast.operators.skew import HotKeys, look_up

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, other_fields map<string, string>, http_head string, payload binary"
)
CAPTURE_TYPES = ("response", "revisit", "resource")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ILLEGAL_IN_URI = re.compile(r'[^\x21-\x7e]|[<>"]')
_HOST_AND_PATH = re.compile(r"(?:[^/?#]*//(?:[^/?#@]*@)?([^/?#]*))?([^#]*)")
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    gzip_level: int = 1,
) -> None:
    """Write (page_id, url, html) to an empty folder, each page as a request, a response and a metadata record.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored
    and the others become revisit records that reference it. The metadata record holds the page id.
    The `_manifest` table is written last and lists the output files.

    Null html becomes an empty payload, a missing url becomes `about:blank`, and a page without an id is always
    stored in full. Record ids are derived from id, url and payload, so duplicate rows produce duplicate records.
    """
    ship_package(pages.sparkSession)
    folder = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            capture for batch in split_batches(batches) for capture in batch.to_pylist()
        )
        if (first := next(captures, None)) is None:
            return
        manifest_entry = {
            "file": f"pages-{TaskContext.get().partitionId():08}.warc.gz",
            "captures": 0,
        }
        with create(f"{folder}/{manifest_entry['file']}") as sink:
            for capture in chain([first], captures):
                manifest_entry["captures"] += 1
                for record in _serialize_capture(capture, date):
                    sink.write(zlib.compress(record, gzip_level, wbits=31))
        yield pa.RecordBatch.from_pylist([manifest_entry])

    captures = _with_originals(pages, min_revisit_bytes)
    captures.mapInArrow(write_partition, "file string, captures long").write.parquet(
        f"{folder}/_manifest"
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under a folder into one RECORD_SCHEMA row per record.

    HTTP message blocks are split into `http_head` and `payload`; other blocks go entirely into `payload`.
    A truncated or malformed file fails the job with an error that names the file.
    """
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for record in _iter_records(path):
                buffer.append(record)
                buffered_bytes += len(record["payload"]) + 512
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    listing = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return listing.select("path").mapInArrow(read_partition, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per response, revisit or resource record.

    The output columns are (capture_id, response, request, metadata, original).
    A request or metadata record belongs to a capture if either references the other in WARC-Concurrent-To,
    even across files; metadata may also reference the capture's request. `metadata` is an array,
    `request` is the request with the smallest id, and `original` is the response that a revisit refers to.
    Missing parts are empty or null. Records are deduplicated by id; those with no id or no matching
    capture are dropped.

    The structs include every column of `records`, so drop large payloads first if they are not needed.
    """
    keyed = records.where(F.col("record_id").isNotNull()).select(
        "record_id", F.struct("*").alias("record")
    )
    deduped = materialize(keyed.dropDuplicates(["record_id"]))
    record_type = F.col("record.record_type")
    captures = deduped.where(record_type.isin(*CAPTURE_TYPES)).toDF(
        "capture_id", "response"
    )

    references = deduped.select("record_id", F.explode("record.concurrent_to"))
    links = references.toDF("via", "record_id").unionByName(
        references.toDF("record_id", "via")
    )
    direct_links = captures.select("capture_id").join(
        links.withColumnRenamed("via", "capture_id"), "capture_id"
    )
    requests = direct_links.join(
        deduped.where(record_type == "request"), "record_id", "semi"
    ).withColumnRenamed("record_id", "via")
    metadata_links = deduped.where(record_type == "metadata").select(
        "record_id", F.explode("record.concurrent_to").alias("via")
    )
    capture_links = direct_links.unionByName(
        requests.join(metadata_links, "via").drop("via")
    ).distinct()
    related_records = (
        capture_links.join(
            deduped.where(record_type.isin("request", "metadata")), "record_id"
        )
        .groupBy("capture_id")
        .agg(F.collect_list("record").alias("found"))
    )
    sorted_records = F.array_sort(F.coalesce("found", F.array()), _compare_ids)
    originals = deduped.where(record_type == "response").toDF("original_id", "original")
    revisits = captures.select(
        "capture_id", F.col("response.refers_to").alias("original_id")
    ).dropna()
    resolved_revisits = HotKeys.of(revisits, ["original_id"]).join(revisits, originals)
    return (
        captures.join(related_records, "capture_id", "left")
        .join(resolved_revisits, "capture_id", "left")
        .select(
            "capture_id",
            "response",
            F.get(
                F.filter(
                    sorted_records, lambda record: record["record_type"] == "request"
                ),
                0,
            ).alias("request"),
            F.filter(
                sorted_records, lambda record: record["record_type"] == "metadata"
            ).alias("metadata"),
            "original",
        )
    )


def _compare_ids(one: Column, other: Column) -> Column:
    return F.when(one["record_id"] < other["record_id"], -1).otherwise(1)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the payload digest and record ids to each page, plus `original` for pages written as revisits."""
    payload = text_or_empty("html").cast("binary")
    page_id = F.col("page_id").cast("long")
    url = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    )
    hashed = ensure_parallelism(
        pages.select(page_id.alias("page_id"), url.alias("url"), payload.alias("text"))
    )
    hashed = hashed.withColumn("digest", F.sha1("text"))
    originals = (
        hashed.where(
            (F.octet_length("text") >= min_revisit_bytes) & page_id.isNotNull()
        )
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    original = F.col("original").withField(
        "id", _record_id("response", "original.page_id", "original.url")
    )
    return look_up(hashed, originals, ["digest"], row_weight=10).select(
        *hashed.columns,
        F.when(page_id < F.col("original.page_id"), original).alias("original"),
        *[
            _record_id(role, "page_id", "url").alias(f"{role}_id")
            for role in ("request", "response", "metadata")
        ],
    )


def _record_id(role: str, page_id_col: str, url_col: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries produce the same id."""
    name_hash = F.md5(
        F.concat_ws(
            " ", F.lit(role), F.col(page_id_col).cast("string"), "digest", url_col
        )
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_capture(capture: dict, date: str) -> Iterator[bytes]:
    uri = _escape_uri(capture["url"])
    original = capture["original"]

    def build_record(
        record_type: str,
        role: str,
        content_type: str,
        fields: dict[str, str],
        block: bytes,
    ) -> bytes:
        warc_fields = {
            "Type": record_type,
            "Record-ID": capture[f"{role}_id"],
            "Date": date,
            "Target-URI": uri,
            **fields,
        }
        lines = "".join(
            f"WARC-{name}: {value}\r\n" for name, value in warc_fields.items()
        )
        header = f"WARC/1.1\r\n{lines}Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    link_fields = {"Concurrent-To": capture["response_id"]}
    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield build_record(
        "request",
        "request",
        "application/http;msgtype=request",
        link_fields,
        request.encode(),
    )

    http_header = _RESPONSE_HEADER_TEMPLATE.format(len(capture["text"]))
    fields = {"Payload-Digest": f"sha1:{capture['digest']}"}
    if original:
        fields |= {
            "Profile": _REVISIT_PROFILE,
            "Refers-To": original["id"],
            "Refers-To-Target-URI": _escape_uri(original["url"]),
            "Refers-To-Date": date,
        }
    record_type, payload = (
        ("revisit", b"") if original else ("response", capture["text"])
    )
    yield build_record(
        record_type,
        "response",
        "application/http;msgtype=response",
        fields,
        http_header.encode() + payload,
    )

    metadata = (
        "" if capture["page_id"] is None else f"page-id: {capture['page_id']}\r\n"
    )
    yield build_record(
        "metadata",
        "metadata",
        "application/warc-fields",
        link_fields,
        metadata.encode(),
    )


def _escape_uri(url: str) -> str:
    return _ILLEGAL_IN_URI.sub(lambda match: quote(match[0]), url)


def _iter_records(path: str) -> Iterator[dict]:
    with open_file(path) as source:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=source) if path.endswith(".gz") else source
        )
        try:
            for line in stream:
                if line.startswith(b"WARC/"):
                    yield _read_record(stream)
                elif line.strip():
                    raise ValueError("a record does not start with its version")
        except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{path} is not a well-formed web archive: {error!r}"
            ) from error


def _read_record(stream: BinaryIO) -> dict:
    lines: list[str] = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and lines:
            lines[-1] += " " + line.strip()
        else:
            lines.append(line)
    pairs = [
        (name.lower(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    fields = dict(pairs)
    length = int(fields.pop("content-length"))
    block = stream.read(length)
    if len(block) != length:
        raise EOFError("a block is shorter than its Content-Length")
    http_header = None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, block, *_ = *_HEADER_TERMINATOR.split(block, maxsplit=1), b""
    fields.pop("warc-concurrent-to", None)
    return {
        "record_id": fields.pop("warc-record-id", None),
        "record_type": fields.pop("warc-type", None),
        "target_uri": fields.pop("warc-target-uri", None),
        "date": fields.pop("warc-date", None),
        "concurrent_to": [
            value for name, value in pairs if name == "warc-concurrent-to"
        ],
        "refers_to": fields.pop("warc-refers-to", None),
        "payload_digest": fields.pop("warc-payload-digest", None),
        "other_fields": fields,
        "http_head": None if http_header is None else http_header.decode("latin-1"),
        "payload": block,
    }
