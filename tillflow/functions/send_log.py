"""Parse the log lines that senders write for each sale they publish to the broker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import expand_struct_once
from tillflow.functions.times import TIME_OF_DAY_PATTERN, DATE_PATTERN

# Full line format: INFO [THREAD] sent Sale(TIME,SHOP,PRODUCT,AMOUNT,COST)
_INTEGER_PATTERN = r"-?\d{1,9}"
_SALE_PATTERN = rf"{DATE_PATTERN} {TIME_OF_DAY_PATTERN},{_INTEGER_PATTERN},{_INTEGER_PATTERN},{_INTEGER_PATTERN},-?\d+\.\d+"
_SEND_LINE_PATTERN = rf"\AINFO \[[^\]]+\] sent Sale\(({_SALE_PATTERN})\)\z"


def parse_logged_sales(log_df: DataFrame) -> DataFrame:
    """Parse ``sent Sale`` lines into the five sale columns, dropping unrelated and malformed lines."""
    raw_values = F.split(F.regexp_extract("log_line", _SEND_LINE_PATTERN, 1), ",")
    values_col = F.col("_values")
    sale = F.struct(
        values_col[0].try_cast("timestamp_ntz").alias("transaction_ts"),
        values_col[1].cast("int").alias("shop_id"),
        values_col[2].cast("int").alias("product_id"),
        values_col[3].cast("int").alias("amount"),
        values_col[4].cast("double").alias("total_cost"),
    )
    return (
        log_df.select("*", expand_struct_once(F.struct(raw_values.alias("_values"))))
        .filter(F.size(values_col) == 5)
        .select("*", expand_struct_once(sale))
        .filter(F.col("transaction_ts").isNotNull())
        .drop("log_line", "_values")
    )
