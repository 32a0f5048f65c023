"""Test estimates against exact values, and models against holdout data and simple baselines."""

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendmill.models.cost_centers import predict_cost_center
from spendmill.models.estimates import estimate_active_resources
from spendmill.models.forecast import forecast_service_cost
from spendmill.models.usage_patterns import cluster_resource_usage
from spendmill.queries import estimates, sql
from spendmill.tables import COST_ROWS
from tests.support import charge, make_df, collect_sorted, run_sql

MONDAY = date(2025, 3, 3)


def run_reference_query(extract: str, query: str) -> pd.DataFrame:
    return run_sql(extract, sql.with_shared_views(query)).to_pandas()


def usage(cost: int, day_offset: int, **values: object) -> dict:
    return charge(
        cost, str(MONDAY + timedelta(days=day_offset)), chargecategory="Usage", **values
    )


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["large", "awkward"])
def extract(request, large, extracts) -> str:
    return {"large": large, **extracts}[request.param]


def test_active_resource_estimates_are_close_to_exact_counts(spark, extract):
    expected = run_reference_query(
        extract,
        """
        SELECT servicename, ['DAY', 'MONTH', 'ALL'][1 + grouping(cost_day) + grouping(month)] grain,
               coalesce(cost_day, month) AS period_start, count(*) AS charge_rows,
               count(DISTINCT resourceid) AS truth
        FROM charges WHERE resourceid IS NOT NULL AND cost_day IS NOT NULL
        GROUP BY servicename, ROLLUP (month, cost_day)
        """,
    )
    actual = estimates.approx_active_resources(spark, extract).toPandas()
    merged = actual.merge(expected)

    assert len(actual) == len(merged) == len(expected)
    assert (
        abs(merged.resources - merged.truth) <= np.maximum(2, 0.05 * merged.truth)
    ).all()


def test_active_resource_estimate_is_accurate_at_high_cardinality(spark):
    charges_df = spark.range(400_000).selectExpr(
        "'compute' AS servicename",
        "CAST(id % 200001 AS string) AS resourceid",
        "concat('2025-06-0', 1 + id % 2) AS chargeperiodstart",
    )
    overall = estimate_active_resources(charges_df).where("grain = 'ALL'").first()
    assert overall.resources == pytest.approx(200_001, rel=0.03)


def test_cost_percentile_rank_error_is_within_one_percent(spark, extract):
    daily_costs = run_reference_query(
        extract,
        """
        SELECT servicename, billingcurrency, list(cost) AS costs, count(*) AS resource_days
        FROM (
            SELECT servicename, billingcurrency, resourceid, cost_day, sum(cost)::DOUBLE AS cost
            FROM charges WHERE resourceid IS NOT NULL AND cost_day IS NOT NULL GROUP BY ALL
        )
        GROUP BY ALL
        """,
    )
    merged = (
        estimates.approx_cost_percentiles(spark, extract).toPandas().merge(daily_costs)
    )

    assert len(merged) == len(daily_costs)
    for group in merged.itertuples():
        for quantile, estimate in (
            (0.5, group.p50),
            (0.9, group.p90),
            (0.99, group.p99),
        ):
            equal = np.isclose(group.costs, estimate, rtol=1e-14, atol=0)
            below = (group.costs < estimate) & ~equal
            assert (
                equal.any()
                and below.mean() - 0.01 <= quantile <= (below | equal).mean() + 0.01
            )


def test_forecast_beats_four_week_mean_baseline(spark, large):
    baseline = run_reference_query(
        large,
        """
        SELECT servicename, billingcurrency, sum(cost)::DOUBLE / 28 AS recent_mean FROM charges
        WHERE chargecategory = 'Usage' AND billingcurrency = 'USD'
          AND cost_day BETWEEN DATE '2025-05-20' AND DATE '2025-06-16'
        GROUP BY ALL
        """,
    )
    merged = estimates.forecast_service_cost(spark, large).toPandas().merge(baseline)
    actual = merged.actual_cost.astype(float)
    assert (
        abs(actual - merged.predicted_cost).sum()
        < abs(actual - merged.recent_mean).sum()
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    steady_series = {"servicename": "steady", "billingcurrency": "USD"}
    charges = [
        *(usage(10, day, **steady_series) for day in range(70) if day % 7 < 5),
        usage(9000, 65, **steady_series),
        usage(500, 70, **steady_series),
        *(
            usage(1, day, servicename="young", billingcurrency="USD")
            for day in range(43, 77)
        ),
        *(usage(1, day, servicename="no currency") for day in range(77)),
        {},
    ]
    forecast_df = forecast_service_cost(
        make_df(spark, COST_ROWS, charges), MONDAY + timedelta(days=70), 7
    )

    rows = collect_sorted(forecast_df, "cost_day", "actual_cost", "predicted_cost")
    assert [actual for _, actual, _ in rows] == [500, 0, 0, 0, 0, 0, 0]
    assert [predicted for *_, predicted in rows] == [10, 10, 10, 10, 10, 0, 0]


def test_forecast_also_trains_on_older_history(spark):
    def forecast_next_monday(historical_cost: int) -> float:
        monday_costs = [historical_cost] * 8 + [10, 30] * 4
        costs = [monday_costs[day // 7] if day % 7 == 0 else 1 for day in range(112)]
        series = {"servicename": "service", "billingcurrency": "USD"}
        charges_df = make_df(
            spark, COST_ROWS, [usage(c, n, **series) for n, c in enumerate(costs)]
        )
        [row] = forecast_service_cost(
            charges_df, MONDAY + timedelta(days=112), 1
        ).collect()
        return row.predicted_cost

    assert (forecast_next_monday(10), forecast_next_monday(30)) == (10, 30)


def test_clusters_beat_quartile_baseline_and_are_independent_of_partitioning(
    spark, large
):
    share_sql = (
        "coalesce(sum(cost) FILTER (isodow(cost_day) = {}), 0)::DOUBLE / sum(cost)"
    )
    profiles = run_reference_query(
        large,
        f"""
        SELECT resourceid, count(DISTINCT cost_day) AS charged_days,
               [{", ".join(map(share_sql.format, range(1, 8)))}] AS profile
        FROM charges
        WHERE chargecategory = 'Usage' AND cost > 0
          AND resourceid IS NOT NULL AND cost_day IS NOT NULL
        GROUP BY ALL HAVING charged_days >= 14
        """,
    )
    clustered_df = estimates.cluster_resource_usage(spark, large)
    merged = (
        clustered_df.toPandas()
        .merge(profiles)
        .sort_values(["weekend_share", "resourceid"])
    )
    points = np.stack(merged.profile)
    clusters = merged.cluster.to_numpy()

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.stack(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def inertia(labels: np.ndarray) -> float:
        return np.choose(labels, squared_distances(labels).T).sum()

    assert len(merged) == len(profiles) and np.allclose(
        merged.weekend_share, points[:, 5:].sum(axis=1)
    )
    assert (squared_distances(clusters).argmin(axis=1) == clusters).mean() > 0.98
    assert inertia(clusters) < inertia(np.arange(len(points)) * 4 // len(points))
    repartitioned_df = spark.read.parquet(f"{large}/cost_rows.parquet").repartition(
        5, F.col("skuid")
    )
    assert collect_sorted(cluster_resource_usage(repartitioned_df)) == collect_sorted(
        clustered_df
    )


@pytest.mark.parametrize("resources", [0, 1, 3])
def test_fewer_profiles_than_clusters(spark, resources):
    charges = [
        usage(1, day, resourceid=str(n)) for n in range(resources) for day in range(14)
    ]
    clustered_df = cluster_resource_usage(make_df(spark, COST_ROWS, [*charges, {}]))
    assert collect_sorted(clustered_df, "cluster") == [(0,)] * resources


def test_cost_center_predictions_are_accurate_on_holdout_resources(spark, large):
    holdout = estimates.predict_cost_center(spark, large).toPandas().dropna()
    assert len(holdout) > 100
    accuracy = (holdout.actual_cost_center == holdout.predicted_cost_center).mean()
    assert accuracy > 0.8

    account_baseline = run_reference_query(
        large,
        """
        SELECT resourceid,
               mode(label) FILTER (right(resourceid, 1) NOT BETWEEN '0' AND '3')
                   OVER (PARTITION BY account) AS usual
        FROM (
            SELECT resourceid, mode(subaccountid) AS account,
                   mode(nullif(regexp_extract(tags, '"cost_center": ?"([^"]*)"', 1), '')) AS label
            FROM charges GROUP BY ALL
        )
        """,
    )
    merged = holdout.merge(account_baseline)
    assert accuracy > (merged.actual_cost_center == merged.usual).mean() > 0.5


def test_cost_center_model_fits_only_on_training_resources(spark):
    def make_row(
        resource_id: str, account_id: str | None, cost_center: object = None
    ) -> dict:
        tags = json.dumps({"cost_center": cost_center})
        return {"resourceid": resource_id, "subaccountid": account_id, "tags": tags}

    training_rows = [
        make_row("a7", "a", "A"),
        make_row("b7", "b", "B"),
        make_row("b8", "b", "B"),
    ]
    scoring_rows = [
        *(make_row("a0", "a", label) for label in ("Y", "X", "", "")),
        make_row("a9", "a", 5),
        make_row("lone", None),
        {},
    ]
    assert collect_sorted(
        predict_cost_center(make_df(spark, COST_ROWS, training_rows + scoring_rows))
    ) == [
        ("a0", "X", "A"),
        ("a9", None, "A"),
        ("lone", None, "B"),
    ]
    untrained_df = predict_cost_center(make_df(spark, COST_ROWS, scoring_rows))
    assert collect_sorted(untrained_df, "predicted_cost_center") == [(None,)] * 3
