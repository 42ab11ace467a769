"""CLI tests. The ``refresh`` and ``reports`` commands are covered by the refresh tests."""

import pyarrow.parquet as pq
import pytest

from rxmart.catalogue import all_jobs
from rxmart.cli import main


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_command_filters_by_manufacturer_and_writes_output(
    spark, odd_dir, tmp_path
):
    output_path = str(tmp_path / "trend")
    main(
        [
            "run",
            "report_brand_trend",
            odd_dir,
            "--manufacturer",
            "RIVAL",
            "--output",
            output_path,
        ]
    )
    assert set(pq.read_table(output_path)["prod_mnf"].to_pylist()) == {"RIVAL"}


def test_run_command_rejects_unsupported_job_option(odd_dir):
    with pytest.raises(SystemExit, match="takes no manufacturer"):
        main(["run", "market_share", odd_dir, "--manufacturer", "RIVAL"])
