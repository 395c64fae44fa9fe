"""Tests for model holdout accuracy, agreement with reference solvers, and target leakage."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from marketlens.catalog import load_reference_sql, get_jobs
from marketlens.listings.queries import listing_sample
from marketlens.models import buyers, fitting, queries, recommendations, valuation
from marketlens.models.forecast import forecast_listings
from marketlens.models.price_effects import estimate_price_effects
from marketlens.models.suspicion import compute_suspicion_scores
from marketlens.sources.tables import read_table
from tests.support import (
    make_source_df,
    purchase,
    run_sql,
    collect_sorted_rows,
    write_tables,
)

MODEL_JOBS = {
    name: job for name, job in get_jobs().items() if job.__module__ == queries.__name__
}

PRICED_LISTINGS_SQL = """
    SELECT *, price / area AS unit_price FROM listings JOIN units USING (listing_id)
    WHERE area > 0 AND price / area BETWEEN 20000 AND 340000 AND published_on IS NOT NULL"""
SHOP_SALES_SQL = """
    SELECT user_id, item_id,
           purchased_at::DATE <= max(purchased_at::DATE) OVER () - 90 AS in_history
    FROM purchases JOIN shop_items USING (item_id)
    WHERE amount > 0 AND user_id IS NOT NULL AND purchased_at IS NOT NULL"""


@pytest.fixture(scope="module")
def single_dir(tmp_path_factory):
    """Write a dataset with one valid training listing, one listing to score, and one buyer."""
    return write_tables(
        tmp_path_factory.mktemp("single"),
        listings=[(1, date(2017, 1, 1), 5.0, 4e6), (2, date(2018, 8, 1), None, 9e6)],
        units=[
            (1, 1, 1, 40.0, None, None, None),
            (2, None, None, 90.0, None, None, None),
        ],
        cities=[(1, "Alder")],
        settlement_types=[(1, "town")],
        players=[(1, None, 1)],
        shop_items=[(1, "Sword")],
        purchases=[purchase(1, at="2023-01-01"), purchase(2, at="2024-01-01")],
    )


@pytest.fixture(scope="module")
def fitted(request, spark, pool):
    """Return a function that fetches a model's output on a dataset as a pandas DataFrame."""

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow().to_pandas()

    futures = {
        (name, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
        for tables in ("empty_dir", "single_dir", "awkward_dir", "large_dir")
        for name, job in MODEL_JOBS.items()
    }
    return lambda name, tables="large_dir": futures[name, tables].result()


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_empty_tables(fitted, name):
    result = fitted(name, "empty_dir")
    if name == "time_on_market_factors":
        assert result["estimate"].isna().sum() == 5
    else:
        assert result.empty


@pytest.mark.parametrize("tables", ["single_dir", "awkward_dir"])
@pytest.mark.parametrize("name", MODEL_JOBS)
def test_outputs_are_finite_for_degenerate_and_dirty_data(fitted, name, tables):
    result = fitted(name, tables)
    assert not np.isinf(result.select_dtypes("float")).any(axis=None)
    if tables == "awkward_dir":
        output_pattern = (
            "probability|predicted|forecast|expected|score|multiplier|estimate|cluster"
        )
        outputs = result.filter(regex=output_pattern)
        assert not outputs.empty
        assert outputs.notna().all(axis=None)


def test_price_model_beats_median_unit_price_baseline(fitted, large_dir):
    listings = run_sql(large_dir, PRICED_LISTINGS_SQL).to_pandas()
    is_train = listings["published_on"] < date(2018, 7, 1)
    scored = listings[~is_train].merge(
        fitted("listing_price_model"), on=["listing_id", "price"]
    )
    assert len(scored) == (~is_train).sum()

    def median_relative_error(predictions):
        return (predictions / scored["price"] - 1).abs().median()

    baseline = scored["area"] * listings["unit_price"][is_train].median()
    assert median_relative_error(
        scored["predicted_price"]
    ) <= 0.5 * median_relative_error(baseline)


@pytest.mark.parametrize(
    ("name", "label", "least_area", "most_bias"),
    [
        ("listing_quick_close_model", "closed_quickly", 0.66, 0.04),
        ("payer_propensity_model", "payer", 0.70, 0.02),
        ("buyer_lapse_model", "lapsed", 0.95, 0.03),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    fitted, name, label, least_area, most_bias
):
    result = fitted(name)
    assert result["probability"].between(0, 1).all()
    assert area_under_curve(result[label], result["probability"]) >= least_area
    assert abs(result["probability"].mean() - result[label].mean()) <= most_bias


def assert_same_scores(actual_df, expected_df, key_col, score_col):
    expected = dict(collect_sorted_rows(expected_df, key_col, score_col))
    assert dict(collect_sorted_rows(actual_df, key_col, score_col)) == pytest.approx(
        expected, rel=1e-6
    )


def test_listing_models_have_no_target_leakage(spark, awkward_dir):
    listings, units = (
        read_table(spark, awkward_dir, table) for table in ("listings", "units")
    )
    is_holdout = col("published_on") >= date(2018, 7, 1)
    masked_durations = listings.withColumn(
        "days_listed", when(~is_holdout, col("days_listed"))
    )
    perturbed_prices = masked_durations.withColumn(
        "price", col("price") + when(is_holdout, 1).otherwise(0)
    )
    for predict, altered, score_col in [
        (valuation.predict_prices, perturbed_prices, "predicted_price"),
        (valuation.predict_quick_closes, masked_durations, "probability"),
    ]:
        assert_same_scores(
            predict(listings, units), predict(altered, units), "listing_id", score_col
        )


def test_payer_propensity_has_no_target_leakage(spark, awkward_dir):
    players, purchases = (
        read_table(spark, awkward_dir, table) for table in ("players", "purchases")
    )
    is_test_user = col("user_id") == 3

    def score_with_label(label):
        relabelled = players.withColumn(
            "payer", when(is_test_user, label).otherwise(col("payer"))
        )
        return buyers.predict_payer_propensity(relabelled, purchases).where(
            is_test_user
        )

    assert_same_scores(
        score_with_label(0), score_with_label(1), "user_id", "probability"
    )


def make_full_and_truncated_logs(spark, data_dir, item_id=1):
    """Return the purchase log with and without its last 90 days, both with the same final row."""
    last_day = datetime(2024, 12, 31)
    final_purchase = make_source_df(
        spark, "purchases", [purchase(0, item_id=item_id, at=last_day)]
    )
    purchases = read_table(spark, data_dir, "purchases")
    history = purchases.where(
        col("purchased_at").cast("date") <= last_day.date() - timedelta(90)
    )
    return purchases.union(final_purchase), history.union(final_purchase)


def test_lapse_risk_ignores_purchases_after_cutoff(spark, small_dir):
    full_scores, truncated_scores = map(
        buyers.lapse_risk, make_full_and_truncated_logs(spark, small_dir)
    )
    assert_same_scores(full_scores, truncated_scores, "user_id", "probability")
    assert set(collect_sorted_rows(truncated_scores, "lapsed")) == {(1,)}


def test_clusters_converge_with_low_inertia(fitted):
    result = fitted("buyer_clusters")
    points = np.log(result[["purchases", "amount_avg", "span_days"]] + [0, 0, 1])
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(result["cluster_no"]).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.mean(squared_distances.argmin(axis=1) + 1 == result["cluster_no"]) >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.33 * (points**2).sum().sum()


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_recommendations_are_unseen_complete_and_sorted(request, fitted, tables):
    sales = run_sql(request.getfixturevalue(tables), SHOP_SALES_SQL).to_pandas()
    history = sales[sales["in_history"]]
    items_by_user = history.groupby("user_id")["item_id"].agg(set)
    known_items = set(history["item_id"])
    recs_by_user = (
        fitted("item_recommendations", tables)
        .sort_values("place")
        .groupby("user_id")
        .agg(list)
    )
    assert set(recs_by_user.index) == {
        user for user, items in items_by_user.items() if items != known_items
    }
    for user, ranks, items, scores in recs_by_user.itertuples():
        unseen_items = known_items - items_by_user[user]
        assert ranks == list(range(1, min(10, len(unseen_items)) + 1))
        assert len(unseen_items & set(items)) == len(items)
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(fitted, large_dir):
    sales = run_sql(large_dir, SHOP_SALES_SQL).to_pandas().drop_duplicates()
    history = sales[sales["in_history"]]
    holdout = sales[~sales["in_history"]]
    holdout_pairs = set(zip(holdout["user_id"], holdout["item_id"]))
    popular_items = history["item_id"].value_counts().index.tolist()
    baseline = {
        (user, item)
        for user, seen_items in history.groupby("user_id")["item_id"].agg(set).items()
        for item in [item for item in popular_items if item not in seen_items][:10]
    }
    result = fitted("item_recommendations")
    hits = holdout_pairs & set(zip(result["user_id"], result["item_id"]))
    assert len(hits) >= 1.25 * len(holdout_pairs & baseline)


def test_recommendations_depend_only_on_training_history(spark, small_dir):
    shop_items = read_table(spark, small_dir, "shop_items")
    purchases, history = make_full_and_truncated_logs(
        spark, small_dir, shop_items.first().item_id
    )
    expected = collect_sorted_rows(
        recommendations.recommend_items(purchases, shop_items)
    )
    assert (
        collect_sorted_rows(
            recommendations.recommend_items(history.repartition(5), shop_items)
        )
        == expected
    )


def test_item_page_rank_matches_dense_solution(fitted, awkward_dir):
    transitions = run_sql(
        awkward_dir,
        """SELECT lag(item_id) OVER (PARTITION BY user_id ORDER BY purchased_at, txn_id), item_id
           FROM (SELECT DISTINCT * FROM purchases WHERE COLUMNS(*) IS NOT NULL) WHERE amount > 0""",
    ).to_pylist()
    result = fitted("item_flow_rank", "awkward_dir")
    assert sorted(result["item_id"]) == sorted({row["item_id"] for row in transitions})
    counts = Counter(tuple(row.values()) for row in transitions)
    adjacency = np.array(
        [
            [counts[a, b] * (a != b) for b in result["item_id"]]
            for a in result["item_id"]
        ]
    )
    assert list(result["moves_in"]) == list(adjacency.sum(axis=0))
    assert list(result["moves_out"]) == list(adjacency.sum(axis=1))
    propagated_scores = result["score"] @ (
        adjacency / adjacency.sum(axis=1, keepdims=True)
    )
    assert result["score"].to_numpy() == pytest.approx(
        0.85 * propagated_scores + 0.15 / len(result), abs=1e-11
    )


def test_item_page_rank_includes_isolated_items(spark):
    purchases = make_source_df(
        spark, "purchases", [purchase(1, 1, 7), purchase(2, 1, 7), purchase(3, 2, 8)]
    )
    ranks = collect_sorted_rows(recommendations.compute_item_page_rank(purchases))
    assert ranks == [(7, 0, 0, pytest.approx(0.5)), (8, 0, 0, pytest.approx(0.5))]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir", "single_dir"])
def test_price_effects_have_zero_mean_residual_per_level(request, fitted, tables):
    listings = run_sql(
        request.getfixturevalue(tables),
        f"""SELECT city_id AS city, year(published_on) AS year, month(published_on) AS month,
                   unit_price
            FROM ({PRICED_LISTINGS_SQL}) WHERE city_id IS NOT NULL""",
    ).to_pandas()
    levels = fitted("season_price_effects", tables).set_index(["factor", "level_id"])
    effects = np.log(levels["multiplier"])
    factors = ["city", "year", "month"]
    residuals = np.log(listings["unit_price"]) - sum(
        listings[name].map(effects[name]) for name in factors
    )
    for factor in factors:
        assert (
            levels["listings"][factor].to_dict()
            == listings[factor].value_counts().to_dict()
        )
        assert residuals.groupby(listings[factor]).mean().abs().max() < 1e-9
    assert [effects["year"].sum(), effects["month"].sum()] == pytest.approx(
        [0, 0], abs=1e-9
    )


def test_price_effects_fit_with_collinear_factors(spark):
    listings = [
        (1, date(2016, 3, 1), None, 50_000.0),
        (2, date(2017, 4, 1), None, 80_000.0),
    ]
    units = [(listing_id, 9, 1, 1.0, 1, 0, 2.5) for listing_id in (1, 2)]
    effects = estimate_price_effects(
        make_source_df(spark, "listings", listings),
        make_source_df(spark, "units", units),
    )
    multipliers = dict(collect_sorted_rows(effects, "level_id", "multiplier"))
    prices = [
        math.prod(multipliers[level] for level in levels)
        for levels in [(9, 2016, 3), (9, 2017, 4)]
    ]
    assert prices == pytest.approx([50_000, 80_000])


def test_duration_factors_maximise_likelihood(fitted, large_dir):
    survival_data = run_sql(
        large_dir,
        f"""SELECT 1, ln(unit_price / 100000), ln(area / 50), region = 'core',
                   coalesce(days_listed, (SELECT max(published_on) FROM listings) - published_on)
                       AS days,
                   days_listed IS NOT NULL
            FROM ({load_reference_sql(listing_sample)})
            WHERE published_on IS NOT NULL AND days > 0""",
    ).to_pandas()
    *features, days, event_observed = survival_data.to_numpy(float).T
    result = fitted("time_on_market_factors")
    assert list(result["term"]) == ["base_days", "unit_price", "area", "core", "shape"]
    assert set(result["listings"]) == {len(survival_data)}

    # The log-likelihood is concave in these parameters, so the Newton step approximates the
    # distance to the optimum.
    *multipliers, shape = result["estimate"]
    params = np.append(-shape * np.log(multipliers), shape)
    design = np.array([*features, np.log(days)])
    cum_hazard = np.exp(params @ design)
    gradient = design @ (event_observed - cum_hazard)
    neg_hessian = (design * cum_hazard) @ design.T
    gradient[-1] += event_observed.sum() / shape
    neg_hessian[-1, -1] += event_observed.sum() / shape**2
    assert np.abs(np.linalg.solve(neg_hessian, gradient)).max() < 1e-6


def test_injected_anomalies_are_flagged_with_expected_reasons(spark):
    def make_purchases(user, count, hours_apart=30, amount=None):
        start = datetime(2024, 1, 1)
        return [
            (
                user,
                1,
                amount or str(10 + user % 9),
                start + timedelta(hours=n * hours_apart),
            )
            for n in range(count)
        ]

    rows = [
        row for user in range(100, 300) for row in make_purchases(user, 5)
    ] + make_purchases(100, 1, amount="0")
    rows += (
        make_purchases(1, 400, hours_apart=0.01)
        + make_purchases(2, 30, amount="0")
        + make_purchases(3, 30, amount="-5")
    )
    rows += make_purchases(4, 5, amount="90000")
    purchases = make_source_df(
        spark, "purchases", [purchase(txn_id, *row) for txn_id, row in enumerate(rows)]
    )
    scores = compute_suspicion_scores(
        purchases, make_source_df(spark, "players", [(1, 1, 0)])
    )
    assert collect_sorted_rows(
        scores.where("suspicious"), "user_id", "reason", "registered"
    ) == [
        (1, "pace", True),
        (2, "free", False),
        (3, "refunds", False),
        (4, "amount", False),
    ]


@pytest.mark.parametrize("data_dir", ["medium_dir", "large_dir"], indirect=True)
def test_bot_account_is_flagged_and_flag_rate_is_low(spark, data_dir):
    scores = queries.suspicious_buyer_scores(spark, data_dir).toPandas()
    assert scores["suspicious"][scores["transactions"].idxmax()]
    assert scores["suspicious"].mean() < 0.01


@pytest.mark.parametrize("name", ["buyer_clusters", "buyer_lapse_model"])
def test_iteration_limit_raises_convergence_error(spark, small_dir, monkeypatch, name):
    monkeypatch.setattr(fitting, "MAX_ITERATIONS", 2)
    with pytest.raises(fitting.ConvergenceError):
        MODEL_JOBS[name](spark, small_dir)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    stock = run_sql(
        large_dir, load_reference_sql(get_jobs()["city_monthly_stock"])
    ).to_pylist()
    stock_by_city_month = {(row["city_id"], row["month_start"]): row for row in stock}
    errors, naive_errors = Counter(), Counter()
    forecasts = collect_sorted_rows(queries.city_listing_forecast(spark, large_dir))
    for city, month, measure, actual, forecast in forecasts:
        naive_forecast = stock_by_city_month.get(
            (city, month.replace(month.year - 1)), {}
        ).get(measure, 0)
        assert actual == stock_by_city_month[city, month][measure]
        assert forecast >= 0
        errors[measure] += abs(forecast - actual)
        naive_errors[measure] += abs(naive_forecast - actual)
    ratios = [
        errors[measure] / naive_errors[measure] for measure in ("published", "removed")
    ]
    assert max(ratios) <= 0.75, ratios


def test_forecast_has_no_lookahead_bias(spark, medium_dir):
    listings, units = (
        read_table(spark, medium_dir, table) for table in ("listings", "units")
    )
    removed_before_cutoff = expr(
        "date_add(published_on, int(rint(days_listed))) < '2018-07-01'"
    )
    listings_at_cutoff = listings.where("published_on < '2018-07-01'").withColumn(
        "days_listed", when(removed_before_cutoff, col("days_listed"))
    )
    full_forecast, cutoff_forecast = (
        {row[:3]: row[4] for row in collect_sorted_rows(forecast_listings(df, units))}
        for df in (listings, listings_at_cutoff)
    )
    assert full_forecast == pytest.approx(cutoff_forecast)


def test_forecast_supports_arbitrary_history_length(spark):
    # One listing per month for 100 months, each removed mid-month 80 months after publication.
    def make_date(month_offset, day):
        return date(2018 + (month_offset + 6) // 12, (month_offset + 6) % 12 + 1, day)

    rows = [
        (n, make_date(n, 1), (make_date(n + 80, 15) - make_date(n, 1)).days)
        for n in range(-100, 0)
    ]
    rows.append((0, date(1018, 1, 1), 5))
    listings = make_source_df(spark, "listings", [(*row, 1.0) for row in rows])
    units = make_source_df(
        spark, "units", [(row[0], 1, 1, None, None, None, None) for row in rows]
    )
    forecasts = [
        forecast
        for (forecast,) in collect_sorted_rows(
            forecast_listings(listings, units), "forecast"
        )
    ]
    assert forecasts == pytest.approx([1] * 24, abs=0.02)
