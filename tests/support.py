"""Shared test helpers for building DataFrames, querying DuckDB and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
import os
import uuid
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa

from rxmart.operators.reshape import create_literal_df
from rxmart.operators.skew import ROWS_PER_TASK_SETTING
from rxmart.silver.conform import conform_wide_sales
from rxmart.sources import feeds

# Force small inputs through the large-data code paths: disable automatic broadcast joins and
# shuffle partition coalescing, and lower the hot-key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_TASK_SETTING: 20,
}


def data_dir(scale: str) -> str:
    """Return the path of the shared test extract for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(spark, schema: str, *rows):
    """Create a DataFrame from literal rows."""
    return create_literal_df(spark, rows, schema)


def sales_row(prescriber, pack, units=None, **column_values):
    """Build a raw sales row. ``units`` maps months to TRx units; other kwargs set columns."""
    column_values.update(
        {f"month_{month}_trx_unit": value for month, value in (units or {}).items()}
    )
    assert set(column_values) <= set(feeds.MONTH_COLUMN_TYPES)
    return (
        prescriber,
        pack,
        *[column_values.get(name) for name in feeds.MONTH_COLUMN_TYPES],
    )


def raw(spark, dataset: feeds.Dataset, *rows):
    """Create a DataFrame from literal rows using a source dataset's schema."""
    return create_df(spark, dataset.schema, *rows)


def wide_sales(spark, *rows):
    """Create a conformed wide sales DataFrame from ``sales_row`` tuples."""
    return conform_wide_sales(raw(spark, feeds.SALES, *rows))


def utc(month: int, day: int = 1, hour: int = 0) -> datetime:
    """Return a UTC timestamp in the sales year."""
    return datetime(2023, month, day, hour, tzinfo=timezone.utc)


def collect_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return _rows((df.select(*columns) if columns else df).toArrow())


def assert_rows(df, *expected) -> None:
    """Assert that a DataFrame has the expected rows, ignoring order but counting duplicates."""
    assert Counter(collect_rows(df)) == Counter(expected)


def get_physical_plan(df) -> str:
    """Return the formatted physical plan as a string."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def max_plan_metric(df, metric_name: str) -> int:
    """Execute a DataFrame and return a metric's maximum value across its physical plan nodes."""

    def iter_metric_values(node):
        for accessor in ("executedPlan", "plan"):
            if accessor in dir(node):
                yield from iter_metric_values(getattr(node, accessor)())
        if node.metrics().contains(metric_name):
            yield node.metrics().apply(metric_name).value()
        for i in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(i))

    df.collect()
    return max(iter_metric_values(df._jdf.queryExecution().executedPlan()))


def count_rows_read(spark, action) -> int:
    """Run an action and return the number of rows its tasks read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counting the rows read")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark quickly evicts skipped stages in long sessions. They read no rows, so ignore them.
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)


@contextlib.contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_jobs(spark, jobs: dict, folder: str) -> dict[str, Future]:
    """Run jobs concurrently (much faster on small data) and return their futures by name."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=job: job(spark, folder).toArrow())
            for name, job in jobs.items()
        }


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the datasets of an extract."""
    with duckdb.connect() as connection:
        for dataset in feeds.DATASETS:
            path = Path(folder) / f"{dataset.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {dataset.name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors don't affect row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    if actual.columns == expected.columns:
        return
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
