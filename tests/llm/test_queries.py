"""Test that the corpus jobs match their reference SQL and handle empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

from marketlens.catalog import load_reference_sql, discover_jobs
from marketlens.llm import queries
from marketlens.llm.tables import REQUIRED_COLUMNS
from marketlens.sources.tables import SchemaError
from tests.support import assert_same_rows

JOBS = discover_jobs(queries)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if load_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in REQUIRED_COLUMNS:
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_reference_sql(JOBS[name])).to_arrow_table()
    assert_same_rows(JOBS[name](spark, medium_dir), expected)


@pytest.fixture(scope="module")
def empty_runs(spark, small_dir, pool, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for table in REQUIRED_COLUMNS:
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return {
        name: pool.submit(lambda job=job: job(spark, str(data_dir)).collect())
        for name, job in JOBS.items()
    }


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(empty_runs, name):
    assert empty_runs[name].result() == []


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("near_duplicates", "text"),
        ("rule_verdicts", "lang"),
        ("source_mixture", "source"),
    ],
)
def test_schema_error_names_missing_column(spark, tmp_path, name, column):
    spark.range(1).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(SchemaError, match=f"documents: .*{column}"):
        JOBS[name](spark, str(tmp_path))
