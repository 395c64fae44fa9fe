"""Tests for the command-line interface."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from marketlens.catalog import get_jobs
from marketlens.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_jobs())


def test_run_prints_the_result(small_dir, capsys):
    main(["run", "purchase_anomaly_counts", small_dir])
    assert "missing" in capsys.readouterr().out


def test_run_forwards_options_and_writes_the_result(awkward_dir, tmp_path):
    options = ["--core-city", "Alder", "--parquet", f"{tmp_path}/out"]
    main(["run", "listing_sample", awkward_dir, *options])
    sample_pdf = pq.read_table(tmp_path / "out").to_pandas()
    assert set(sample_pdf["city"][sample_pdf["region"] == "core"]) == {"Alder"}


@pytest.mark.parametrize(
    ("job", "options", "column", "allowed"),
    [
        (
            "listing_sample",
            "--unit-prices 90000 99000",
            "unit_price",
            range(90_000, 99_001),
        ),
        ("listing_calendar", "--years 2016 2016", "published_year", [date(2016, 1, 1)]),
        (
            "buyer_frequency_tier",
            "--min-purchases 60",
            "positive_purchases",
            range(60, 10**6),
        ),
    ],
)
def test_thresholds_are_passed_to_the_job(
    small_dir, tmp_path, job, options, column, allowed
):
    main(["run", job, small_dir, *options.split(), "--parquet", f"{tmp_path}/out"])
    values = pq.read_table(tmp_path / "out")[column].to_pylist()
    assert values
    assert all(value in allowed for value in values)


@pytest.mark.parametrize(
    "options",
    ["--years 2018 2015", "--unit-prices 9 1", "--town-share 0", "--min-purchases 0"],
)
def test_invalid_thresholds_are_rejected(options):
    with pytest.raises(ValueError, match="must"):
        main(["run", "study_threshold_sweep", "data", *options.split()])


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["nothing", "data"], "there is no job"),
        (["payer_share", "data", "--seed", "1"], "no use for"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err
