"""Tests that sliced operators match Spark's single-task window functions and limit slice size."""

from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    dense_rank,
    explode,
    lag,
    least,
    length,
    lit,
    ntile,
    row_number,
    zeroifnull,
)

from marketlens.operators import ranking, sequences
from marketlens.operators.ordering import build_ordered_groups
from marketlens.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("large_data_paths")

ROWS = 3000
parametrize_group_keys = pytest.mark.parametrize(
    "keys", [[], ["group"]], ids=["whole", "grouped"]
)


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data with two hot keys (one null), many small groups, and tied or null sort keys."""
    rng = Random(0)
    start = datetime(2024, 3, 10, 2)
    table = pa.Table.from_pylist(
        [
            {
                "id": f'"{number}"\nё',
                "group": rng.choice(["hot", None, f"group {rng.randrange(400)}"]),
                "at": rng.choice(
                    [None, *[start + timedelta(0, 0, rng.randrange(900))] * 9]
                ),
                "value": rng.choice([None, *[rng.randrange(-5, 20)] * 5]),
            }
            for number in range(ROWS)
        ]
    )
    schema = "id string, group string, at timestamp_ntz, value bigint"
    return materialize(spark.createDataFrame(table, schema))


def plain(keys):
    return Window.partitionBy(*keys).orderBy("at", "id")


def make_ordered_groups(df, keys, **options):
    return build_ordered_groups(df, keys, ["at", "id"], **options)


def get_max_slice_size(groups):
    row_numbers = groups.rows.select(row_number().over(groups.within()).alias("row"))
    return row_numbers.agg(F.max("row")).first()[0]


@parametrize_group_keys
def test_slice_size_is_bounded_for_skewed_groups(rows, keys):
    assert get_max_slice_size(make_ordered_groups(rows, keys)) < ROWS / 30


def test_duplicate_rows_are_distributed_across_slices(spark):
    duplicates = spark.range(ROWS).select(
        lit(1).alias("group"), least("id", lit(9)).alias("value")
    )
    assert (
        get_max_slice_size(build_ordered_groups(duplicates, ["group"], ["value"]))
        < ROWS / 30
    )
    expected = duplicates.withColumn(
        "previous", lag("value").over(Window.orderBy("value"))
    )
    actual = sequences.with_lag(
        build_ordered_groups(duplicates, ["group"], ["value"]), "value", "previous"
    )
    assert_same_rows(actual, expected.toArrow())


@parametrize_group_keys
@pytest.mark.parametrize(
    "copies", [1, ROWS], ids=["few copies", "one row copied very often"]
)
def test_distinct_removes_duplicates(rows, keys, copies):
    one_row = materialize(rows.limit(1))
    duplicates = one_row.withColumn("copy", explode(array_repeat(lit(0), copies))).drop(
        "copy"
    )
    groups = make_ordered_groups(
        rows.union(rows).union(duplicates), keys, distinct=True
    )
    expected = rows.withColumn("tile", ntile(9).over(plain(keys)))
    assert_same_rows(ranking.with_ntile(groups, 9), expected.toArrow())


def test_plan_size_does_not_grow_with_slice_count(spark):
    df = spark.range(160_000).withColumn("group", col("id") % 2)
    coarse_groups = build_ordered_groups(df, ["group"], ["id"])
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        fine_groups = build_ordered_groups(df, ["group"], ["id"])
    slice_counts = [
        groups.rows.select("_slice").distinct().count()
        for groups in (coarse_groups, fine_groups)
    ]
    assert slice_counts == [128, 10_000]
    coarse_df, fine_df = (
        ranking.with_row_number(groups) for groups in (coarse_groups, fine_groups)
    )
    assert len(get_physical_plan(fine_df)) < 1.05 * len(get_physical_plan(coarse_df))
    assert (
        fine_df.filter("position = id div 2 + 1 AND group_rows = 80000").count()
        == 160_000
    )


def test_only_large_groups_are_split(rows):
    groups = make_ordered_groups(rows, ["group"])
    assert collect_sorted_rows(
        rows.filter(groups.is_cut).select("group").distinct()
    ) == [(None,), ("hot",)]


@parametrize_group_keys
def test_running_total_matches_native_window(rows, keys):
    weight = zeroifnull("value")
    expected = rows.withColumns(
        {
            "so_far": F.sum(weight).over(plain(keys)),
            "all": F.sum(weight).over(Window.partitionBy(*keys)),
        }
    )
    actual = sequences.with_running_total(
        make_ordered_groups(rows, keys), col("value"), "so_far", "all"
    )
    assert_same_rows(actual, expected.toArrow())


@parametrize_group_keys
def test_lag_matches_native_window(rows, keys):
    expected = rows.withColumn("previous", lag("value").over(plain(keys)))
    actual = sequences.with_lag(make_ordered_groups(rows, keys), "value", "previous")
    assert_same_rows(actual, expected.toArrow())


@pytest.mark.parametrize("jump", [3, 22], ids=["short runs", "runs over many slices"])
def test_run_ids_and_totals_match_native_window(rows, jump):
    def starts_new_run(previous, current):
        return current > previous + jump

    run_window = plain(["group", "run"])
    totals = {"step": lit(1), "so_far": zeroifnull("value")}
    expected = (
        rows.withColumn(
            "starts", starts_new_run(lag("value").over(plain(["group"])), col("value"))
        )
        .withColumn("run", count_if("starts").over(plain(["group"])) + 1)
        .withColumns(
            {name: F.sum(weight).over(run_window) for name, weight in totals.items()}
        )
        .drop("starts")
    )
    actual = sequences.with_run_ids(
        make_ordered_groups(rows, ["group"]), "value", starts_new_run, "run", totals
    )
    assert_same_rows(actual, expected.toArrow())


@parametrize_group_keys
@pytest.mark.parametrize("tiles", [1, 7, 5000])
def test_ntile_matches_native_window(rows, keys, tiles):
    expected = rows.withColumn("tile", ntile(tiles).over(plain(keys)))
    assert_same_rows(
        ranking.with_ntile(make_ordered_groups(rows, keys), tiles), expected.toArrow()
    )


def test_dense_ranks_and_ntile_scores_for_multiple_measures(rows):
    non_null_df = rows.filter(col("value").isNotNull())
    measures = {"by_value": col("value"), "by_length": length("id")}
    ranks = {
        name: dense_rank().over(Window.orderBy(measure.desc())).cast("bigint")
        for name, measure in measures.items()
    }
    scores = {
        name: ntile(5).over(Window.orderBy(measure, "id"))
        for name, measure in measures.items()
    }
    assert_same_rows(
        ranking.with_dense_ranks(non_null_df, "id", measures),
        non_null_df.withColumns(ranks).toArrow(),
    )
    assert_same_rows(
        ranking.with_ntile_scores(non_null_df, "id", measures, 5),
        non_null_df.withColumns(scores).toArrow(),
    )


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [
        ({"C": 3, "A": 5, "B": 3}, ["A", "B"]),
        ({None: 9, "A": 5, "B": 3, "C": 1}, ["A"]),
        ({None: 3, "A": 3}, ["A"]),
    ],
)
def test_keep_largest_groups(spark, sizes, kept):
    groups = spark.createDataFrame(
        pa.table({"name": list(sizes), "size": list(sizes.values())})
    )
    actual = collect_sorted_rows(
        ranking.keep_largest_groups(groups, "name", "size"), "name"
    )
    assert actual == [(name,) for name in kept]
