"""Inputs and scratch folders shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.scratch import create_scratch_folder
from tillflow.sources.tables import SHOP_MESSAGES
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.replay import History, Replay
from tillflow.streaming.run import StreamRun


def sales_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(SHOP_MESSAGES.path(data_dir))


def read_sales_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw message envelopes from the sales topic."""
    return sales_topic(data_dir).read(spark).select(*SHOP_MESSAGES.columns)


def output_path(spark: SparkSession, purpose: str) -> str:
    """Return a scratch path that does not exist yet."""
    return f"{create_scratch_folder(spark, purpose)}/output"


def new_run(spark: SparkSession, until_stopped: bool = False) -> StreamRun:
    """Create a streaming run with a fresh checkpoint folder."""
    return StreamRun(
        create_scratch_folder(spark, "progress"),
        until_stopped,
        _state_partitions(spark),
    )


def new_replay(
    spark: SparkSession, *histories: History, days_per_batch: int = 1
) -> Replay:
    """Create a run that replays stored history by arrival date, with a fresh checkpoint folder."""
    return Replay(
        create_scratch_folder(spark, "progress"),
        histories,
        days_per_batch,
        _state_partitions(spark),
    )


def _state_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if it is unset."""
    default_parallelism = spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions", str(default_parallelism)))
