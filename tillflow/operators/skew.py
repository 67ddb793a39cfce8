"""Skew-tolerant aggregates for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT_BUCKETS = 64


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    A window would put a whole group into one task. Instead, groups are partially aggregated within
    tasks, and the results are joined back using a salt hashed from ``salt_by``. A group's aggregates
    are replicated only to the salts it uses, so small groups add no overhead. Adaptive query execution
    can split the join further. ``df`` is read twice, and rows with a null key are dropped.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_SALT_BUCKETS)).cast("int")
    )
    salt_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_salt"))
    )
    groups = salted.groupBy(key).agg(
        salt_bitmask.alias("_used"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    if having is not None:
        groups = groups.filter(having)
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)),
        lambda salt: F.bit_get("_used", salt) == 1,
    )
    replicated = groups.withColumn("_salt", F.explode(salts)).drop("_used")
    return salted.join(replicated, [key, "_salt"]).drop("_salt")
