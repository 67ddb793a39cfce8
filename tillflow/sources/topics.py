"""Message topics backed by a Kafka broker or by a folder that emulates one.

Both produce envelopes with the ``shop_messages`` schema. Both accept outgoing messages with
``source_id`` (the row that a message was built from), ``sent_at`` and ``msg_value``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.files import StoragePath
from tillflow.functions.times import to_utc_ntz, time_literal
from tillflow.operators.lookup import lookup_join
from tillflow.sinks.folders import Folder, validate_label, write_if_absent
from tillflow.sources.tables import SHOP_MESSAGES, stream_files

SALES_TOPIC = "shops_records"
START_POSITIONS = ("latest", "earliest")

_KAFKA_SCHEME = "kafka://"

# Split large Kafka partitions across several tasks.
_KAFKA_READ_OPTIONS = {"maxRecordsPerPartition": "1000000"}

_STORED_SCHEMA = f"{SHOP_MESSAGES.schema}, source_id bigint"

# monotonically_increasing_id stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def _validate_start_position(start: str) -> str:
    if start not in START_POSITIONS:
        raise ValueError(
            f"the start position is one of {START_POSITIONS}, not {start!r}"
        )
    return start


def _last_offsets(messages: DataFrame, output_col: str) -> DataFrame:
    return messages.groupBy("partition_id").agg(F.max("msg_offset").alias(output_col))


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka`` package on the classpath.

    ``options``, such as authentication settings, are passed through to the connector.
    """

    servers: str
    name: str = SALES_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: str = "latest"
    ) -> DataFrame:
        """Stream the topic. The connector saves the starting offsets in the query's checkpoint."""
        subscription = {
            "subscribe": self.name,
            "startingOffsets": _validate_start_position(start),
        }
        options = _KAFKA_READ_OPTIONS | subscription | self._connection()
        records = spark.readStream.format("kafka").options(**options).load()
        return records.select(
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("partition").cast("long").alias("partition_id"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            to_utc_ntz("timestamp").alias("msg_ts"),
            F.col("timestampType").alias("ts_type"),
        )

    def send(self, messages: DataFrame, label: str) -> None:
        """Publish messages with a null key. The connector provides at-least-once delivery."""
        records = messages.select(
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("binary").alias("key"),
            F.col("msg_value").cast("binary").alias("value"),
        )
        records.write.format("kafka").options(**self._connection()).save(mode="append")


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet envelopes, either captured from a broker or written by ``send``."""

    path: str
    name: str = SALES_TOPIC

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages; ``source_id`` is null for captured messages."""
        stored = spark.read.schema(_STORED_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return stored.filter(F.col("topic") == self.name)

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream the whole topic, starting from its earliest message."""
        return stream_files(spark, self.path, SHOP_MESSAGES.schema).filter(
            F.col("topic") == self.name
        )

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint: str,
        start: str = "latest",
        at: datetime | None = None,
    ) -> DataFrame:
        """Stream the topic from the beginning or the end of each partition.

        The end is the highest stored offset, or the highest that arrived before ``at``. The first
        subscription saves these offsets under ``checkpoint``; later subscriptions reuse them and
        ignore ``start``. A partition without a saved offset is read in full. As on a broker,
        subscribing creates the topic if it does not exist.
        """
        if not (folder := StoragePath(spark, self.path)).exists():
            folder.make_folder()
        before_cutoff = (
            F.lit(True) if at is None else F.col("msg_ts") < time_literal(at)
        )
        skipped = self.read(spark).filter(
            before_cutoff & F.lit(_validate_start_position(start) == "latest")
        )
        end_offsets = _last_offsets(skipped, "start_after")
        offset_store = Folder(spark, f"{checkpoint}/start_offsets", end_offsets.schema)
        write_if_absent(end_offsets, StoragePath(spark, offset_store.path))
        n_offsets = offset_store.read().count()
        if not n_offsets:
            return self.follow(spark)
        return (
            lookup_join(
                self.follow(spark),
                offset_store.read(),
                ["partition_id"],
                max_rows=n_offsets,
            )
            .filter(
                F.col("start_after").isNull()
                | (F.col("msg_offset") > F.col("start_after"))
            )
            .select(*SHOP_MESSAGES.columns)
        )

    def send(self, messages: DataFrame, label: str) -> None:
        """Publish messages with a null key. The write is idempotent per label.

        Each write task maps to a topic partition and continues from that partition's last offset.
        """
        spark = messages.sparkSession
        folder = StoragePath(spark, self.path)
        envelopes = messages.select(
            (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("msg_offset"),
            F.lit(self.name).alias("topic"),
            F.spark_partition_id().cast("long").alias("partition_id"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("msg_value").cast("binary"),
            F.col("sent_at").alias("msg_ts"),
            F.lit(0).alias("ts_type"),
            "source_id",
        )
        if folder.names():
            end_offsets = _last_offsets(self.read(spark), "last")
            offset = F.col("msg_offset") + F.zeroifnull(F.col("last") + 1)
            envelopes = lookup_join(
                envelopes, end_offsets, ["partition_id"]
            ).withColumn("msg_offset", offset)
        write_if_absent(
            envelopes.drop("last"), folder / f"send={validate_label(label)}"
        )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str, name: str = SALES_TOPIC) -> Topic:
    """Open a Kafka topic for ``kafka://HOST:PORT,...?OPTION=VALUE&...``, otherwise a folder topic."""
    if address.startswith(_KAFKA_SCHEME):
        servers, _, query_string = address.removeprefix(_KAFKA_SCHEME).partition("?")
        return KafkaTopic(servers, name, dict(parse_qsl(query_string)))
    return FolderTopic(address, name)
