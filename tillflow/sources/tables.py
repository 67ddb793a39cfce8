"""Source tables and their fixed schemas. All timestamps are UTC, stored as ``timestamp_ntz``."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.files import StoragePath


def stream_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or folder as a stream.

    Each micro-batch reads all available files. File order is arbitrary, so splitting a backlog across
    batches could cause the watermark to drop records that were not late.
    """
    if StoragePath(spark, path).is_file():
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


@dataclass(frozen=True)
class Table:
    """A table stored in the data directory as a file or folder named ``NAME.parquet``."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_files(spark, self.path(data_dir), self.schema)

    def check(
        self, df: DataFrame, required_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``df`` if the required columns match this table's schema; otherwise raise ``ValueError``."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{column} should be {self.columns[column]} but is {actual_types.get(column, 'missing')}"
            for column in required_columns or self.columns
            if actual_types.get(column) != self.columns[column]
        ]
        if errors:
            raise ValueError(
                f"the input is not shaped like {self.name}: {'; '.join(errors)}"
            )
        return df


# Sales from directly connected tills. Rows with the same record_id are exact duplicates.
TILL_RECORDS = Table(
    "till_records",
    {
        "record_id": "bigint",
        "received_at": "timestamp_ntz",
        "transaction_ts": "timestamp_ntz",
        "shop_id": "bigint",
        "product_id": "bigint",
        "amount": "int",
        "total_cost": "double",
    },
)

# Broker message envelopes for all topics. A message is identified by topic, partition and offset.
SHOP_MESSAGES = Table(
    "shop_messages",
    {
        "msg_offset": "bigint",
        "topic": "string",
        "partition_id": "bigint",
        "msg_key": "binary",
        "msg_value": "binary",
        "msg_ts": "timestamp_ntz",
        "ts_type": "int",
    },
)

# Log lines from the senders that publish to the sales topic.
SENDER_LOG = Table(
    "sender_log",
    {
        "line_id": "bigint",
        "sender_id": "bigint",
        "logged_at": "timestamp_ntz",
        "log_line": "string",
    },
)

# Inputs for generating sales: three uniform random draws that select a shop, product and quantity.
RECORD_DRAFTS = Table(
    "record_drafts",
    {
        "draft_id": "bigint",
        "drafted_at": "timestamp_ntz",
        "is_late": "boolean",
        "shop_draw": "double",
        "product_draw": "double",
        "amount_draw": "double",
    },
)

# Sender ticks at five-second intervals. The counter resets whenever a sender restarts.
FEED_TICKS = Table(
    "feed_ticks",
    {
        "tick_id": "bigint",
        "sender_id": "bigint",
        "tick_no": "bigint",
        "tick_at": "timestamp_ntz",
        "test_mode": "boolean",
    },
)

# The initial price list and its change feed. A change with a null price deletes the product.
PRODUCT_PRICES = Table(
    "product_prices", {"product_id": "bigint", "unit_price": "double"}
)
PRICE_CHANGES = Table(
    "price_changes",
    {
        "change_id": "bigint",
        "product_id": "bigint",
        "effective_at": "timestamp_ntz",
        "unit_price": "double",
    },
)

# Sampling weights for shops, products within a shop, and quantities.
SHOP_WEIGHTS = Table(
    "shop_weights", {"shop_id": "bigint", "weight": "double", "time_zone": "string"}
)
SHOP_PRODUCT_WEIGHTS = Table(
    "shop_product_weights",
    {"shop_id": "bigint", "product_id": "bigint", "weight": "double"},
)
AMOUNT_WEIGHTS = Table("amount_weights", {"amount": "bigint", "weight": "double"})

TABLES = (
    TILL_RECORDS,
    SHOP_MESSAGES,
    SENDER_LOG,
    RECORD_DRAFTS,
    FEED_TICKS,
    PRODUCT_PRICES,
    PRICE_CHANGES,
    SHOP_WEIGHTS,
    SHOP_PRODUCT_WEIGHTS,
    AMOUNT_WEIGHTS,
)
