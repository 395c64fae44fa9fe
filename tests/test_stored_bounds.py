"""Verify that outlier trimming bounds are cached until a table's files change."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from marketlens.extracts.flats import plausible_units
from marketlens.listings.queries import listing_city_scorecard, listing_seasonality
from marketlens.operators import outliers
from marketlens.operators.outliers import PercentileBound, trim_outliers
from marketlens.sources.fingerprints import fingerprint, get_or_compute
from marketlens.sources.layouts import publish
from marketlens.sources.tables import catalog_source, read_table, table_path
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    make_source_df,
    collect_sorted_rows,
    write_tables,
)


def units(*areas):
    return [(n, 1, 1, area, None, None, None) for n, area in enumerate(areas)]


@pytest.fixture
def searches(monkeypatch):
    """Spy on `around_percentiles` to count how often bounds are computed."""
    monkeypatch.setattr(
        outliers, "around_percentiles", Mock(wraps=outliers.around_percentiles)
    )
    return outliers.around_percentiles


def test_subsequent_reports_reuse_cached_bounds(spark, tmp_path, searches):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=1))
    first_result = collect_sorted_rows(listing_seasonality(spark, data_dir))
    listing_city_scorecard(spark, data_dir)
    assert (
        collect_sorted_rows(listing_seasonality(spark.newSession(), data_dir))
        == first_result
    )
    assert searches.call_count == 1


def test_changed_added_or_removed_file_invalidates_cached_bounds(
    spark, tmp_path, searches
):
    table_dir = Path(table_path(tmp_path / "flats 100%", "units"))
    table_dir.mkdir(parents=True)

    def trim_after_file_change(filename, *areas):
        if areas:
            pq.write_table(
                make_arrow_table("units", units(*areas)), table_dir / filename
            )
        else:
            (table_dir / filename).unlink()
        return [
            area
            for (area,) in collect_sorted_rows(
                plausible_units(spark, table_dir.parent), "area"
            )
        ]

    assert trim_after_file_change("a.parquet", 0.1, 0.1 + 0.2, 0.3) == [0.1, 0.3]
    assert trim_after_file_change("a.parquet", 0.1, 0.7, 0.5) == [0.1, 0.5]
    assert trim_after_file_change("b.parquet", 0.8, 0.9) == [0.1, 0.5, 0.7, 0.8]
    assert trim_after_file_change("a.parquet") == [0.8]
    assert searches.call_count == 4


def test_bounds_are_not_reused_across_percentiles_or_filters(spark, tmp_path):
    units_df = read_table(
        spark, write_tables(tmp_path, units=units(1.0, 2.0, 3.0, 4.0)), "units"
    )
    cases = [(units_df, 1), (units_df, 0.5), (units_df.filter("area < 4"), 1)]
    assert [
        trim_outliers(df, [PercentileBound("area", fraction)]).count()
        for df, fraction in cases
    ] == [3, 1, 2]


def test_catalog_tables_have_a_fingerprint_but_views_do_not(spark, tmp_path):
    def get_units_fingerprint(schema):
        return fingerprint(read_table(spark, catalog_source(schema), "units"))

    publish(
        make_source_df(spark, "units", units(1.0)), str(tmp_path), "growing", "units"
    )
    initial_fingerprint = get_units_fingerprint("growing")
    assert initial_fingerprint is not None
    assert get_units_fingerprint("growing") == initial_fingerprint
    [version_dir] = tmp_path.glob("units/0*")
    pq.write_table(make_arrow_table("units", units(2.0)), version_dir / "later.parquet")
    assert get_units_fingerprint("growing") != initial_fingerprint

    spark.sql("CREATE SCHEMA viewing")
    spark.sql("CREATE VIEW viewing.units AS SELECT * FROM growing.units WHERE area > 1")
    assert get_units_fingerprint("viewing") is None


def test_cache_entry_without_completion_marker_is_ignored(spark, tmp_path):
    units_df = read_table(spark, write_tables(tmp_path, units=units(1.0)), "units")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.rglob("*.complete"))
    assert get_or_compute(units_df, "anything", lambda: [1]) == [1]
    [marker] = set(checkpoint_dir.rglob("*.complete")) - existing_markers
    marker.unlink()
    assert get_or_compute(units_df, "anything", lambda: [2]) == [2]
    assert get_or_compute(units_df, "anything", lambda: [3]) == [2]
