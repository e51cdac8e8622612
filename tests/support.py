"""Helpers for building small inputs and comparing results."""

import csv
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def day(number: int) -> date:
    """Return the date ``number`` days after 1 March 2020."""
    return date(2020, 3, 1) + timedelta(days=number)


def to_compact_date(value: date) -> int:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return int(f"{value:%Y%m%d}")


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_csv(path: Path, header, rows, line_terminator: str = "\n") -> str:
    """Write a CSV file with a header using the standard library, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_terminator)
        writer.writerow(header)
        writer.writerows(rows)
    return str(path)


@contextmanager
def counting_tasks(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, sorted({stage for job in jobs for stage in job.stageIds})
    )
    task_counts += [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


def to_sorted_tuples(rows) -> list[tuple]:
    """Return DataFrame or list rows as tuples, sorted by non-floats first to tolerate rounding."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted((tuple(row) for row in rows), key=sort_key)


def _is_close(actual, expected, tolerance: float, floor: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*p, tolerance, floor) for p in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=floor)
    return actual == expected


def assert_rows(actual, expected, tolerance: float = 1e-8, floor: float = 0.0) -> None:
    """Assert that rows match in any order, within relative ``tolerance`` or absolute ``floor``."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance, floor
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    """Assert that the schema and rows match ``query`` run in DuckDB on the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = pa.table(connection.sql(query))
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(result_df, zip(*expected.to_pydict().values()))
