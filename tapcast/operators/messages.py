"""Decoding the messages of the input topic: `click_id,ip,app,device,os,channel,click_time` in UTF-8."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcast.functions.columns import all_not_null, evaluate_once, zero_if_null
from tapcast.functions.parsing import parse_cell

FIELDS = {
    "click_id": "bigint",
    "ip": "int",
    "app": "int",
    "device": "int",
    "os": "int",
    "channel": "int",
    "click_time": "timestamp",
}


def decode(messages: DataFrame) -> DataFrame:
    """Parse each `payload` into seven typed columns and add `reason`: the first validation error, or null if valid.

    The reasons are 'empty', 'encoding', 'field_count', 'integer' and 'time'. Quotes are treated literally,
    and spaces around a field are trimmed. Malformed payloads never raise. Also supports streaming DataFrames.
    """
    text = F.col("payload").cast("string")
    raw_fields = F.col("_cells")
    parsed_fields = [
        parse_cell(f"trim(get(_cells, {index}))", data_type).alias(name)
        for index, (name, data_type) in enumerate(FIELDS.items())
    ]
    format_error = (
        F.when(zero_if_null(F.length("payload")) == 0, "empty")
        .when(~F.is_valid_utf8(text), "encoding")
        .when(F.size(raw_fields) != len(FIELDS), "field_count")
    )
    integer_cols = [name for name in FIELDS if name != "click_time"]
    field_error = F.when(~all_not_null(integer_cols), "integer").when(
        F.col("click_time").isNull(), "time"
    )
    return (
        messages.withColumn("_cells", F.split(text, ",", len(FIELDS) + 1))
        .select(
            *messages.columns,
            evaluate_once(*parsed_fields, format_error.alias("reason")),
        )
        .withColumn("reason", F.coalesce("reason", field_error))
    )


def get_valid_clicks(decoded: DataFrame) -> DataFrame:
    """Return the valid messages as typed clicks, without the raw payload."""
    return decoded.filter(F.col("reason").isNull()).drop("reason", "payload")


def get_malformed_messages(decoded: DataFrame) -> DataFrame:
    """Return the malformed messages with their error reason and original payload."""
    return decoded.filter(F.col("reason").isNotNull()).drop(*FIELDS)
