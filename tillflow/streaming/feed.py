"""Streaming producers that publish sales to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.jobs.feed import FeedTables, build_sales, build_outgoing_messages
from tillflow.session import cached
from tillflow.sinks.folders import BatchLog
from tillflow.sources.topics import Topic
from tillflow.streaming.run import Batch, StreamRun


def publish_drafts(
    run: StreamRun,
    drafts: DataFrame,
    feed: FeedTables,
    topic: Topic,
    quarantine_path: str,
) -> BatchLog:
    """Build and publish a sale for each draft in a stream; return the quarantine log.

    Drafts that cannot be built are written to ``quarantine_path`` with their ``problem``.
    """
    quarantine_columns = [*drafts.columns, "problem"]
    sales = build_sales(drafts, feed)
    quarantine_log = BatchLog(
        drafts.sparkSession, quarantine_path, sales.select(*quarantine_columns).schema
    )

    def publish_batch(batch: Batch) -> None:
        is_valid = F.col("problem").isNull()
        with cached(batch.rows) as batch_df:
            topic.send(
                build_outgoing_messages(
                    batch_df.filter(is_valid), "draft_id", "drafted_at"
                ),
                batch.label,
            )
            invalid_drafts = batch_df.filter(~is_valid).select(*quarantine_columns)
            if not invalid_drafts.isEmpty():
                quarantine_log.append(invalid_drafts, batch.label)

    run.each_batch("sender", sales, publish_batch)
    return quarantine_log


def relay_messages(run: StreamRun, messages: DataFrame, topic: Topic) -> None:
    """Republish a stream of captured messages to a topic with their payloads unchanged."""
    outgoing = messages.select(
        F.col("msg_offset").alias("source_id"),
        F.col("msg_ts").alias("sent_at"),
        "msg_value",
    )
    run.each_batch(
        "sender", outgoing, lambda batch: topic.send(batch.rows, batch.label)
    )


def check_delivery(published: DataFrame, totals: DataFrame) -> None:
    """Raise if the sales count in ``totals`` differs from the number of published messages."""
    n_published = published.count()
    n_counted = totals.agg(F.sum("n_sales")).first()[0] or 0
    if n_published != n_counted:
        raise RuntimeError(
            f"{n_published} messages were published, but {n_counted} sales were counted"
        )
