"""Segment shops by product mix using k-means clustering on sparse tables.

Mixes and centroids are stored with one row per product, so neither the shops nor the product
catalogue has to fit in one process. Unlike MLlib's k-means, this implementation uses no randomness,
leaves no segment empty and sums in fixed point, so results are reproducible regardless of
how the data is partitioned.
"""

import math

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.models.weights import count_product_sales
from tillflow.operators.records import filter_not_null
from tillflow.scratch import materialize

# Reassign a shop only if its distance improves by more than this, which guarantees convergence.
_MIN_GAIN = 1e-9

# Initial centroids are chosen from the largest shops, with this many candidates per segment.
_CANDIDATES_PER_SEED = 4


def _deterministic_sum(
    value: Column, upper_bound: int, window: WindowSpec | None = None
) -> Column:
    """Sum in fixed point so the result is order-independent. The total must not exceed ``upper_bound``."""
    scale = 2.0 ** (62 - upper_bound.bit_length())
    total = F.sum((value * scale).cast("long"))
    return F.zeroifnull(total if window is None else total.over(window)) / scale


def _compute_product_mixes(sales: DataFrame) -> DataFrame:
    """Compute each shop's ``share`` per product, plus the squared norm and fingerprint of its mix."""
    shop_window = Window.partitionBy("shop_id")
    return (
        count_product_sales(sales)
        .withColumn("n_sales", F.sum("n_sold").over(shop_window))
        .withColumn("share", F.col("n_sold") / F.col("n_sales"))
        .withColumn(
            "square",
            _deterministic_sum(F.col("share") * F.col("share"), 1, shop_window),
        )
        .withColumn(
            "fingerprint",
            F.bit_xor(F.xxhash64("product_id", "share")).over(shop_window),
        )
    )


def _segment_dot_products(
    assigned_mixes: DataFrame, n_segments: int, n_mix_rows: int
) -> DataFrame:
    """Compute the dot product of each shop's mix with the summed mixes of each ``segment``."""
    share = F.col("share")
    segment_ids = range(n_segments)
    sums = (
        _deterministic_sum(F.when(F.col("segment") == i, share), n_mix_rows)
        for i in segment_ids
    )
    product_sums = assigned_mixes.groupBy("product_id").agg(
        F.array(*sums).alias("sums")
    )
    dot_products = (
        _deterministic_sum(share * F.col("sums")[i], n_mix_rows) for i in segment_ids
    )
    return (
        assigned_mixes.join(product_sums, "product_id")
        .groupBy("shop_id", "n_sales", "square", "segment")
        .agg(F.array(*dot_products).alias("overlaps"))
    )


def _shop_index(shop_ids: list[int]) -> Column:
    """Return the zero-based index of ``shop_id`` in a short list of ids, or null if it is absent."""
    position = F.array_position(F.lit(shop_ids).cast("array<bigint>"), F.col("shop_id"))
    return (F.nullifzero(position) - 1).cast("int")


def _pick_seeds(mixes: DataFrame, n_seeds: int, n_mix_rows: int) -> list[int]:
    """Select up to ``n_seeds`` shops with distinct mixes by farthest-first traversal from the largest.

    Only large shops are considered, and distance is weighted by the square root of a shop's sales
    count, because sampling noise makes small shops look like outliers.
    """
    rank = F.struct((-F.col("n_sales")).alias("size"), "shop_id")
    ranked_shops = (
        mixes.groupBy("fingerprint").agg(F.min(rank).alias("rank")).orderBy("rank")
    )
    candidate_ids = [
        row.rank.shop_id for row in ranked_shops.take(n_seeds * _CANDIDATES_PER_SEED)
    ]
    if len(candidate_ids) <= n_seeds:
        return candidate_ids
    singletons = filter_not_null(
        mixes.withColumn("segment", _shop_index(candidate_ids)), "segment"
    )
    first_seed, *candidates = sorted(
        _segment_dot_products(singletons, len(candidate_ids), n_mix_rows).collect(),
        key=lambda row: row.segment,
    )
    seeds = [first_seed]

    def weighted_seed_distance(shop: Row) -> float:
        min_distance = min(
            shop.square - 2 * shop.overlaps[seed.segment] + seed.square
            for seed in seeds
        )
        return min_distance * math.sqrt(shop.n_sales)

    while len(seeds) < n_seeds:
        seeds.append(max(candidates, key=weighted_seed_distance))
        candidates.remove(seeds[-1])
    return [seed.shop_id for seed in seeds]


def _summarize_segments(shops: DataFrame) -> dict[int, Row]:
    """Collect each non-empty segment's ``size``, lowest shop id (``first``) and squared centroid norm (``square``)."""
    assigned_dot_product = F.col("overlaps")[F.col("segment")].cast("decimal(28,18)")
    summaries = (
        filter_not_null(shops, "segment")
        .groupBy("segment")
        .agg(
            F.count("*").alias("size"),
            F.min("shop_id").alias("first"),
            (
                F.sum(assigned_dot_product).cast("double") / F.count("*") / F.count("*")
            ).alias("square"),
        )
    )
    return {row.segment: row for row in summaries.collect()}


def _with_distances(shops: DataFrame, summaries: dict[int, Row]) -> DataFrame:
    """Add each shop's squared ``distance`` to its assigned centroid, and its ``nearest`` segment."""
    # Pass the summaries as one constant array so their values do not change Spark's generated code.
    centroids = F.array(
        *(
            F.struct(
                *(
                    F.lit(row[name]).alias(name)
                    for name in ("segment", "size", "square")
                )
            )
            for row in summaries.values()
        )
    )

    def compute_distance(centroid: Column) -> Column:
        dot_product = F.col("overlaps")[centroid["segment"]] / centroid["size"]
        distance = F.greatest(
            F.col("square") - 2 * dot_product + centroid["square"], F.lit(0.0)
        )
        return F.struct(
            distance.alias("distance"), centroid["segment"].alias("segment")
        )

    distances = F.transform(centroids, compute_distance)
    assigned = F.filter(distances, lambda entry: entry["segment"] == F.col("segment"))
    return shops.withColumns(
        {"distance": F.get(assigned, 0)["distance"], "nearest": F.array_min(distances)}
    )


def _next_segment(
    shops: DataFrame, summaries: dict[int, Row], n_segments: int
) -> Column | None:
    """Return each shop's next segment assignment, or None once the assignments have converged.

    An empty segment gets the shop farthest from its centroid, excluding shops in singleton segments.
    If no segment is empty, each shop moves to the nearest centroid when that reduces its distance.
    """
    segment = F.col("segment")
    if empty_segments := set(range(n_segments)) - set(summaries):
        in_multi_shop_segment = segment.isin(
            [row.segment for row in summaries.values() if row.size > 1]
        )
        farthest_shop = (
            shops.filter(in_multi_shop_segment | segment.isNull())
            .orderBy(F.desc("distance"), "shop_id")
            .first()
        )
        return F.when(
            F.col("shop_id") == farthest_shop.shop_id, min(empty_segments)
        ).otherwise(segment)
    should_reassign = segment.isNull() | (
        F.col("distance") > F.col("nearest.distance") + _MIN_GAIN
    )
    if shops.filter(should_reassign).isEmpty():
        return None
    return F.when(should_reassign, F.col("nearest.segment")).otherwise(segment)


def segment_shops(sales: DataFrame, n_segments: int = 6) -> DataFrame:
    """Cluster shops into ``n_segments`` non-empty segments, or fewer if there are fewer distinct mixes.

    Segments are numbered from 1 in order of their lowest shop id. ``mix_distance`` is the squared
    Euclidean distance from a shop's mix to its segment's centroid (the unweighted mean), and no other
    centroid is closer. Sales are read once; iterations run over one row per shop and product.
    """
    mixes = materialize(_compute_product_mixes(sales), "mixes")
    n_mix_rows = mixes.count()
    seeds = _pick_seeds(mixes, n_segments, n_mix_rows)
    if not seeds:
        return mixes.selectExpr(
            "shop_id", "n_sales", "1 AS segment", "0D AS mix_distance"
        )

    assigned_mixes = mixes.withColumn("segment", _shop_index(seeds))
    while True:
        shops = materialize(
            _segment_dot_products(assigned_mixes, len(seeds), n_mix_rows), "segments"
        )
        summaries = _summarize_segments(shops)
        shops = _with_distances(shops, summaries)
        next_segment = _next_segment(shops, summaries, len(seeds))
        if next_segment is None:
            break
        assigned_mixes = mixes.join(
            shops.select("shop_id", next_segment.alias("segment")), "shop_id"
        )

    sorted_segments = sorted(
        summaries, key=lambda segment_id: summaries[segment_id].first
    )
    return shops.select(
        "shop_id",
        "n_sales",
        F.array_position(F.lit(sorted_segments), F.col("segment"))
        .cast("int")
        .alias("segment"),
        F.col("distance").alias("mix_distance"),
    )
