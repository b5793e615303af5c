"""Helpers for comparing results as multisets of rows and running reference SQL in DuckDB."""

import datetime
import math
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from deedmill.operators.joins import BROADCAST_BYTES_CONF
from deedmill.operators.medians import MAX_GROUP_ROWS_CONF
from deedmill.sources.inputs import SCHEMAS
from deedmill.sources.partitioned import PartitionedTable

# Force large-scale plans on small tables: nothing is broadcast and most groups count as skewed.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_CONF: "0",
    MAX_GROUP_ROWS_CONF: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    retained_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    return [
        scala_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    return df.mapInArrow(yield_then_fail, df.schema)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot misalign rows."""
    exact_values = [
        repr(value.timestamp() if isinstance(value, datetime.datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same rows, including duplicates, in any order."""
    actual = sorted(collect_rows(actual), key=_row_sort_key)
    expected = sorted(collect_rows(expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the reference SQL."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual, expected)


def assert_trades(table: PartitionedTable, trades: Iterable[dict]) -> None:
    """Assert that the table contains exactly the given curated rows."""
    assert_same_rows(table.read(), [trade.values() for trade in trades])
