"""Message topics backed by Kafka or by a directory.

A message is a row with the topic's `schema`. Both implementations provide `read_stream`, `read` and `publish`,
so jobs can use them interchangeably.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tapcast.sources import files
from tapcast.sources.tables import overwrite_table

BYTES_PER_TRIGGER = 256 << 20
MESSAGES_PER_TRIGGER = 6_000_000

# Maps message columns to the Kafka record fields they are read from.
_RECORD_FIELDS = {
    "topic_partition": "partition",
    "topic_offset": "offset",
    "sent_at": "timestamp",
    "payload": "value",
}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files.

    Publishing is idempotent and commits with a single rename. Like Spark's streaming checkpoints, this requires
    a file system with atomic renames. Rows with equal values in the `together` columns go to the same file.

    A micro-batch reads all pending files or, if `bytes_per_trigger` is set, whole files up to that size,
    so a backlog is processed incrementally. With `retire_to`, the consumer (which must be the only one)
    archives processed files to that directory, keeping each trigger's file listing small.
    """

    path: str
    schema: str
    together: Sequence[str] = ()
    bytes_per_trigger: int | None = None
    retire_to: str | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.bytes_per_trigger:
            if "poll_id" in StructType.fromDDL(self.schema).names and list(
                self.together
            ) != ["poll_id"]:
                raise ValueError(
                    "a bounded intake would split named polls, unless each is published together"
                )
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_trigger)
        if self.retire_to:
            reader = reader.options(
                cleanSource="archive", sourceArchiveDir=self.retire_to
            )
        return self._open(spark, reader)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._open(spark, spark.read)

    def publish(self, messages: DataFrame, name: str) -> None:
        """Publish the messages, unless a batch with this `name` has already been published."""
        spark = messages.sparkSession
        target_path = f"{self.path}/{name}"
        if files.exists(spark, target_path):
            return
        staging_path = f"{self.path}/_publishing-{name}"
        messages = _cast_to_schema(messages, self.schema)
        overwrite_table(
            messages.repartition(*self.together) if self.together else messages,
            staging_path,
        )
        files.move(spark, staging_path, target_path)

    def _open(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        files.make_folder(spark, self.path)
        return (
            reader.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options` (brokers, security, tuning) are passed unchanged to Spark's Kafka connector.

    If the schema has a `payload` column, it becomes the record value and the other columns form a JSON key.
    Otherwise the whole row is serialized as a JSON value. Writes are at-least-once, so a consumer may
    receive identical duplicates after a failure. A micro-batch reads at most `messages_per_trigger`
    messages and leaves the rest for the next trigger.
    """

    name: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_trigger: int = MESSAGES_PER_TRIGGER

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._open(
            spark.readStream.option("maxOffsetsPerTrigger", self.messages_per_trigger)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._open(spark.read)

    def publish(self, messages: DataFrame, name: str) -> None:
        self.to_records(messages).write.format("kafka").options(**self.options).option(
            "topic", self.name
        ).save()

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Serialize rows to (key, value) records for the Kafka connector."""
        messages = _cast_to_schema(messages, self.schema)
        if "payload" not in messages.columns:
            return messages.select(F.to_json(F.struct("*")).alias("value"))
        key_columns = [name for name in messages.columns if name not in _RECORD_FIELDS]
        key = (
            F.to_json(F.struct(*key_columns))
            if key_columns
            else F.lit(None).cast("string")
        )
        return messages.select(key.alias("key"), F.col("payload").alias("value"))

    def from_records(self, records: DataFrame) -> DataFrame:
        """Deserialize Kafka records into rows with the topic's schema."""
        schema = StructType.fromDDL(self.schema)
        if "payload" not in schema.names:
            return records.select(
                F.from_json(F.col("value").cast("string"), schema).alias("row")
            ).select("row.*")
        key = F.from_json(F.col("key").cast("string"), schema)
        columns = [
            records[_RECORD_FIELDS[name]] if name in _RECORD_FIELDS else key[name]
            for name in schema.names
        ]
        return records.select(*columns).toDF(*schema.names)

    def _open(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return self.from_records(
            reader.format("kafka")
            .options(**self.options)
            .option("subscribe", self.name)
            .load()
        )


Topic = FolderTopic | KafkaTopic


def _cast_to_schema(messages: DataFrame, schema: str) -> DataFrame:
    return messages.select(
        *[
            F.col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(schema)
        ]
    )
