"""Ingest a raw topic into a typed sales table and quarantine invalid messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import all_not_null
from tillflow.functions.money import money_sum
from tillflow.functions.wire import SALE_COLUMNS, decode_sales
from tillflow.jobs.payloads import rejection_reason
from tillflow.sinks.folders import Folder
from tillflow.streaming.run import StreamRun

STORED = "stored"
QUARANTINED = "quarantined"

FILES_PER_DATE = 256

# Each range of 2**20 offsets goes to the same file, so small batches do not create many small files.
_OFFSET_RUN_BITS = 20


def ingest_messages(
    run: StreamRun,
    messages: DataFrame,
    landing_path: str,
    files_per_date: int = FILES_PER_DATE,
) -> Folder:
    """Route each message in a stream to one of two partitions under ``landing_path``.

    ``destination=stored`` is the sales table, partitioned by ``event_date``: every record that has an
    event time, with its topic partition and offset. ``destination=quarantined`` holds the raw bytes of
    all other messages, with the rejection ``reason``. One sink commits both atomically, so a message is
    parsed once and appears in exactly one of them after any restart. Read from ``landing_path``, where
    Spark keeps the log of committed files, and filter on ``destination``.

    A batch writes at most ``files_per_date`` files per date, regardless of the number of input tasks.
    """
    is_valid = F.col("transaction_ts").isNotNull()
    routed = decode_sales(messages).select(
        "partition_id",
        "msg_offset",
        "msg_ts",
        *(F.when(is_valid, F.col(name)).alias(name) for name in SALE_COLUMNS),
        *(
            F.when(~is_valid, F.col(name)).alias(name)
            for name in ("msg_key", "msg_value")
        ),
        F.when(~is_valid, rejection_reason()).alias("reason"),
        F.when(is_valid, STORED).otherwise(QUARANTINED).alias("destination"),
        F.to_date("transaction_ts").alias("event_date"),
    )
    offset_range_hash = F.hash(
        "partition_id", F.shiftright("msg_offset", _OFFSET_RUN_BITS)
    )
    repartitioned = routed.repartition(
        "event_date", F.pmod(offset_range_hash, F.lit(files_per_date))
    )
    return run.to_folder(
        "landing", repartitioned, landing_path, ["destination", "event_date"]
    )


def summarize_ingestion(ingested: DataFrame) -> DataFrame:
    """Summarize ingested messages by arrival date, destination and event date."""
    is_incomplete = (F.col("destination") == STORED) & ~all_not_null(*SALE_COLUMNS)
    return ingested.groupBy(
        F.to_date("msg_ts").alias("arrival_date"), "destination", "event_date"
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if(is_incomplete).alias("n_incomplete"),
        money_sum("total_cost").alias("total_cost"),
    )
