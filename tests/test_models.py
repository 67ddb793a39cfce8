"""Tests for models with no single correct output, using brute-force checks and holdout-day accuracy."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import at, collect_sorted_rows, till_records
from tillflow.jobs.feed import FeedTables, build_sales
from tillflow.models import segments
from tillflow.models.forecast import forecast_last_day
from tillflow.models.late_risk import score_last_day
from tillflow.models.weights import store_fitted_weights
from tillflow.plans.models import queries
from tillflow.sources.tables import RECORD_DRAFTS, TILL_RECORDS


def load_sales_and_arrival_dates(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return sales with a non-null event time and shop, and the distinct arrival dates of all records."""
    sales = pd.read_parquet(TILL_RECORDS.path(data_dir))
    dates = sales.received_at.dt.floor("D").drop_duplicates().sort_values()
    return sales.dropna(subset=["transaction_ts", "shop_id"]), dates


def sold(spark, products_by_shop: dict[int | None, list]):
    rows = [
        (at("09:00"), None, shop, product, 1, 1.0)
        for shop in products_by_shop
        for product in products_by_shop[shop]
    ]
    return till_records(spark, rows)


def assert_converged(sales: pd.DataFrame, segments_df, n_segments: int) -> None:
    counts = pd.crosstab(sales.shop_id, sales.product_id)
    product_mixes = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    actual = segments_df.toArrow().to_pandas().sort_values("shop_id")
    assert actual.shop_id.tolist() == counts.index.tolist()
    assert actual.n_sales.tolist() == counts.sum(axis=1).tolist()
    assert actual.segment.drop_duplicates().tolist() == list(range(1, n_segments + 1))

    labels = actual.segment.to_numpy() - 1
    centroids = np.stack(
        [product_mixes[labels == label].mean(axis=0) for label in range(n_segments)]
    )
    distances = ((product_mixes[:, None, :] - centroids) ** 2).sum(axis=2)
    assert actual.mix_distance.to_numpy() == pytest.approx(
        distances[range(len(labels)), labels], abs=1e-12
    )
    assert (actual.mix_distance <= distances.min(axis=1) + 1e-8).all()


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_shops_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sales = pd.read_parquet(TILL_RECORDS.path(data_dir))
    assert_converged(sales, queries.shop_segments(spark, data_dir), 6)


def test_segmentation_recovers_clusters_regardless_of_partitioning(spark):
    rng = random.Random(21)
    products_by_shop = {
        shop: [0] + [10 * (shop % 3) + rng.randrange(6) for _ in range(40)]
        for shop in range(9)
    }
    sales = sold(spark, products_by_shop)
    actual = collect_sorted_rows(segments.segment_shops(sales, 3))
    assert [row[2] for row in actual] == [1, 2, 3] * 3
    assert actual == collect_sorted_rows(
        segments.segment_shops(sales.repartition(7), 3)
    )


def test_segment_count_is_capped_by_distinct_product_mixes(spark):
    sales = sold(
        spark, {5: [1, 2], 3: [1, 1, 2, 2, None], 4: [7], 6: [None], None: [8]}
    )
    assert collect_sorted_rows(segments.segment_shops(sales)) == [
        (3, 4, 1, 0.0),
        (4, 1, 2, 0.0),
        (5, 2, 1, 0.0),
    ]


def test_empty_segment_is_reseeded(spark, monkeypatch):
    sales = sold(spark, {1: [1], 2: [1, 1], 3: [2], 4: [2, 3], 5: [4]})
    monkeypatch.setattr(segments, "_pick_seeds", lambda *_: [1, 99, 2])
    assert_converged(sales.toArrow().to_pandas(), segments.segment_shops(sales, 3), 3)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(
    spark, sample_root, size
):
    data_dir = str(sample_root / size)
    sales, dates = load_sales_and_arrival_dates(data_dir)
    training_dates = dates[:-1]
    event_time = sales.transaction_ts
    training = sales[
        sales.received_at.dt.floor("D").isin(training_dates)
        & event_time.dt.floor("D").isin(training_dates)
    ]
    predictions = queries.forecast_hourly_sales(spark, data_dir).toArrow().to_pandas()
    shop_hours = pd.MultiIndex.from_arrays(
        [predictions.shop_id, predictions.window_start.dt.hour]
    )

    def count_hourly_sales(df):
        hourly_counts = df.groupby([df.shop_id, df.transaction_ts.dt.hour]).size()
        return hourly_counts.reindex(shop_hours, fill_value=0).to_numpy()

    actual = count_hourly_sales(sales[event_time.dt.floor("D") == dates.iloc[-1]])
    baseline = count_hourly_sales(training) / len(training_dates)
    assert shop_hours.is_unique and len(shop_hours) == 24 * training.shop_id.nunique()
    assert predictions.n_sales.tolist() == actual.tolist()
    assert predictions.forecast.sum() == pytest.approx(baseline.sum(), rel=0.25)
    assert (
        abs(predictions.forecast - actual).sum() <= 1.05 * abs(baseline - actual).sum()
    )


def test_forecast_trains_only_on_earlier_days(spark):
    training_times = [at(f"2024-10-{day} 09:30") for day in (21, 21, 22, 22)]
    training = [(time, time, 1) for time in training_times]
    holdout_time = at("2024-10-24 09:30")
    excluded = [
        (holdout_time, training_times[0], 1),
        (training_times[0], holdout_time, 1),
        (holdout_time, holdout_time, 2),
        (holdout_time, None, 1),
    ]
    excluded += [
        (training_times[0], at("2000-01-01 09:30"), 3),
        (training_times[0], at("2024-10-23 09:30"), 1),
    ]
    sales = till_records(spark, [(*row, 1, 1, 1.0) for row in training + excluded])
    predictions = collect_sorted_rows(forecast_last_day(sales))
    assert len(predictions) == 24
    assert [row for row in predictions if row[2] or row[3]] == [
        (1, at("2024-10-24 09:00"), 1, 2.0)
    ]


def log_loss(was_late, risk) -> float:
    return -np.log(np.where(was_late, risk, 1 - risk)).mean()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_late_risk_log_loss_is_within_tolerance_of_shop_late_rate_baseline(
    spark, sample_root, size
):
    data_dir = str(sample_root / size)
    sales, dates = load_sales_and_arrival_dates(data_dir)
    sales = sales.drop_duplicates("record_id").sort_values("record_id")
    sales["late"] = sales.received_at - sales.transaction_ts > timedelta(minutes=5)
    is_holdout = sales.received_at >= dates.iloc[-1]
    training = sales[~is_holdout]
    holdout = sales[is_holdout]
    shop_stats = (
        training.groupby("shop_id")
        .late.agg(["sum", "size"])
        .reindex(holdout.shop_id, fill_value=0)
    )
    baseline = (shop_stats["sum"] + 30 * training.late.mean()) / (
        shop_stats["size"] + 30
    )

    predictions = (
        queries.late_risk_model(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("record_id")
    )
    assert predictions.record_id.tolist() == holdout.record_id.tolist()
    assert predictions.was_late.tolist() == holdout.late.tolist()
    assert log_loss(holdout.late, predictions.risk) <= 1.05 * log_loss(
        holdout.late, baseline
    )


def test_late_risk_depends_on_shop_and_time_of_day(spark):
    rows = []
    for day in range(21, 28):
        for shop, hour, minutes_late in [
            (1, "09", 0),
            (1, "19", 6),
            (2, "09", 5),
            (2, "19", 5),
        ] * 10:
            time = at(f"2024-10-{day} {hour}:00")
            rows.append((time + timedelta(minutes=minutes_late), time, shop, 1, 1, 1.0))
    holdout = [
        (at("2024-10-28 19:00"), 1),
        (at("2024-10-28 09:00"), 1),
        (at("2024-10-28 19:00"), 2),
    ]
    rows += [
        (time, time, shop, 1, 1, 1.0) for time, shop in [*holdout, (holdout[0][0], 99)]
    ]
    risks = collect_sorted_rows(
        score_last_day(till_records(spark, rows)), "record_id", "risk"
    )
    evening_risk, morning_risk, on_time_shop_risk, new_shop_risk = (
        risk for _, risk in risks
    )
    assert 0 < on_time_shop_risk < morning_risk < evening_risk < 1
    assert new_shop_risk == pytest.approx(0.25, abs=0.01)


def test_late_risk_defaults_to_one_half_without_training_data(spark):
    sales = till_records(spark, [(at("09:06"), at("09:00"), 1, 1, 1, 1.0)])
    assert collect_sorted_rows(score_last_day(sales.union(sales))) == [
        (1, 1, True, 0.5)
    ]


def test_feed_builds_sales_from_fitted_weights(spark, awkward_dir, tmp_path):
    store_fitted_weights(sold(spark, {1: [1, 2, 2], 2: [3]}), str(tmp_path))
    config = FeedTables.read(spark, awkward_dir, str(tmp_path))
    valid_sales = build_sales(RECORD_DRAFTS.read(spark, awkward_dir), config).where(
        "problem IS NULL"
    )
    assert set(collect_sorted_rows(valid_sales, "shop_id", "product_id", "amount")) == {
        (1, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
    }
