"""Verify that the purchase study scans the log three times and detects changes between scans."""

from decimal import Decimal

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from marketlens.plans.queries import purchase_study_run
from marketlens.plans.studies import build_purchase_study, run_study
from marketlens.purchases import amounts
from marketlens.purchases.log import PurchaseLog, SharedPurchaseLog
from marketlens.sources.files import ChangedSourceError
from marketlens.sources.scratch import materialize_with_metrics
from marketlens.sources.tables import GAME_TABLES, read_tables
from tests.support import (
    make_source_df,
    purchase,
    run_sql,
    track_rows_read,
    collect_sorted_rows,
)

AMOUNTS = ["10", "2.50", "0", "0", None, "-4"]


@pytest.fixture
def log(spark):
    rows = [
        purchase(n, user_id=n % 2, amount=amount) for n, amount in enumerate(AMOUNTS)
    ]
    return make_source_df(
        spark, "purchases", [*rows, rows[0], purchase(9, None, at=None)]
    )


def test_nine_reports_share_three_scans(spark, small_dir, tmp_path):
    tables = read_tables(spark, small_dir, GAME_TABLES)
    tracked_df, rows_read = track_rows_read(tables["purchases"])
    study = build_purchase_study(**{**tables, "purchases": tracked_df})
    assert (
        run_study(spark, study, str(tmp_path)).select("report").distinct().count() == 9
    )
    assert rows_read.value == 3 * tables["purchases"].count()


def test_observed_metrics_require_no_extra_scan(log):
    tracked_df, rows_read = track_rows_read(log)
    shared_log = SharedPurchaseLog(tracked_df)
    assert collect_sorted_rows(amounts.anomaly_counts(shared_log)) == [
        ("missing", 1),
        ("zero", 2),
    ]
    assert collect_sorted_rows(amounts.zero_share(shared_log)) == [(0.25,)]
    assert shared_log.amounts().figures["spend"] == Decimal("32.50")
    assert rows_read.value == 2 * 8


def test_user_summary_counts_rows_positive_purchases_and_transactions_separately(log):
    columns = [
        "user_id",
        "purchases",
        "positive_purchases",
        "transactions",
        "spend",
        "gap_days",
    ]
    expected = [
        (None, 1, 1, 1, 10, None),
        (0, 4, 2, 1, 20, 0),
        (1, 3, 1, 1, Decimal("2.5"), 0),
    ]
    for log_cls in (PurchaseLog, SharedPurchaseLog):
        purchase_log = log_cls(log)
        assert collect_sorted_rows(purchase_log.users(), *columns) == expected
        assert collect_sorted_rows(purchase_log.buyers()) == [
            (user_id, *metrics) for user_id, _, *metrics, _ in expected
        ]


def test_inconsistent_scans_raise_source_changed_error(log, monkeypatch):
    partial_users_df = PurchaseLog(log.filter("txn_id > 0")).users()
    monkeypatch.setattr(PurchaseLog, "users", lambda _: partial_users_df)
    with pytest.raises(ChangedSourceError, match="purchases 8 and 6"):
        SharedPurchaseLog(log)


def test_study_filters_by_year_range(spark, small_dir):
    totals_df = purchase_study_run(spark, small_dir, years=(2023, 2023))
    actual = totals_df.filter(
        "report = 'purchase_amount_summary' AND column_name = 'purchases'"
    ).first()
    expected = run_sql(
        small_dir, "SELECT count(*) FROM purchases WHERE year(purchased_at) = 2023"
    )
    assert actual.total == expected[0][0].as_py()


@pytest.mark.parametrize(("size", "largest"), [(0, None), (100, 6)])
def test_metrics_are_observed_during_materialization(spark, size, largest):
    remainders_df = spark.range(size).groupBy((col("id") % 7).alias("rest")).count()
    materialized_df, metrics = materialize_with_metrics(
        remainders_df, largest=F.max("rest")
    )
    assert metrics == {"largest": largest}
    assert materialized_df.count() == min(size, 7)


def test_observing_metrics_does_not_break_ml_prediction(spark):
    labels_df = spark.range(2).selectExpr("double(id) AS label")
    materialized_df, _ = materialize_with_metrics(labels_df, rows=count("*"))
    training_df = materialized_df.withColumn(
        "features", array_to_vector(array("label"))
    )
    model = LogisticRegression(maxIter=2).fit(training_df)
    assert collect_sorted_rows(model.transform(training_df), "prediction") == [
        (0,),
        (1,),
    ]
