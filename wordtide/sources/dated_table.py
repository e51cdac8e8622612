"""Parquet tables with incremental, atomic, exactly-once upserts.

Each change writes its rows to a new folder and then commits a marker listing the table's current
parts for every period. Readers load the latest commit and merge rows by key (merge-on-read), so
they never see a partial change. Stored files are immutable.
"""

import logging
import uuid
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.cluster import broadcast_if_small, materialize
from wordtide.sources.files import Files, base_name, literal_path
from wordtide.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

PERIODS = ("day", "week", "month")

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METADATA_SCHEMA = "_change bigint, _deleted boolean"
_SETTING_KEYS = ("schema", "key", "rule", "period")


def validate_period(period: str) -> str:
    """Return ``period``, or raise if it is not a supported partition granularity."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}")
    return period


class Part(NamedTuple):
    """The data one change wrote to one period: its folder and an upper bound on its row count."""

    folder: str
    n_rows: int


def _select_parts_to_compact(parts: Sequence[Part], n_rows: int) -> list[Part]:
    """Select the most recent parts that are small enough to compact with ``n_rows`` new rows.

    This keeps each part over twice the size of the next, so both the number of parts per period
    and the number of rewrites per row stay logarithmic for any write pattern.
    """
    selected = []
    for part in reversed(parts):
        if part.n_rows > 2 * n_rows:
            break
        selected.insert(0, part)
        n_rows += part.n_rows
    return selected


@dataclass(frozen=True)
class DatedTable:
    """A table with one row per ``key``, partitioned by the day, week or month of its ``day``.

    ``rule`` sets how non-key columns are merged for duplicate keys: either the latest row wins or
    an aggregate function combines them. If ``period`` is None, no ``day`` column is required.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    rule: Literal["latest", "sum", "bit_or"] = "latest"
    period: str | None = "day"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "DatedTable | None":
        """Open the table at ``path``, or return None if it has no commits."""
        commit = _read_latest_commit(Files(spark), path)
        return cls(spark, path, **commit["settings"]) if commit else None

    def read(self) -> DataFrame:
        """Read the current snapshot; later changes do not affect the result."""
        return self._current_rows(self._parts())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df``, a materialized DataFrame of ``day`` and key columns.

        Only the partitions containing those days are listed and read.
        """
        periods = self._row_counts(keys_df)
        df = self._current_rows(
            {p: parts for p, parts in self._parts().items() if p in periods}
        )
        return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")

    def changed_by(
        self, change_id: int, periods: Container[str] | None = None
    ) -> DataFrame:
        """Read the rows written by a committed change, optionally limited to ``periods``.

        Summed columns may contain partial sums.
        """
        commit = self._files.read_marker(self._marker(change_id))
        selected = [
            period
            for period in commit["periods"]
            if periods is None or period in periods
        ]
        parts = {period: [Part(commit["folder"], 0)] for period in selected}
        return (
            self._scan(parts).where(F.col("_change") == change_id).select(self._columns)
        )

    def periods(self) -> set[str]:
        """Return the periods that have stored rows, without reading any data files."""
        return set(self._parts())

    def next_change(self) -> int:
        """Return the ID that follows the latest committed change."""
        return _read_latest_commit(self._files, self.path).get("change", -1) + 1

    def apply(
        self, change_id: int, df: DataFrame, deleted: Column | bool = False
    ) -> None:
        """Upsert ``df`` (one row per key) as ``change_id``; do nothing if already committed.

        Change IDs must increase. If the job stops before the commit, the table is unchanged. Under
        the ``latest`` rule, rows where ``deleted`` is true delete their key.
        """
        if change_id < self.next_change():
            return
        metadata = {
            "_change": F.lit(change_id).cast("long"),
            "_deleted": F.lit(deleted),
        }
        df = materialize(df.withColumns(metadata).select(*self._columns, *metadata))
        parts = self._parts()
        counts = self._row_counts(df)
        to_compact = {
            period: _select_parts_to_compact(parts.get(period, []), n)
            for period, n in counts.items()
        }
        folder = f"_parts/part={change_id:012d}-{uuid.uuid4().hex}"
        if counts:
            full_rewrites = [
                period
                for period in counts
                if to_compact[period] == parts.get(period, [])
            ]
            self._write(df, to_compact, full_rewrites, folder)

        for period, n_rows in counts.items():
            retained = [
                part for part in parts.get(period, []) if part not in to_compact[period]
            ]
            n_rows += sum(part.n_rows for part in to_compact[period])
            parts[period] = [*retained, Part(folder, n_rows)]
        written_paths = self._files.matches(f"{literal_path(self.path)}/{folder}/*=*")
        periods = [base_name(path).partition("=")[2] for path in written_paths]
        for empty_period in counts.keys() - periods:
            del parts[empty_period]
        commit = {
            "change": change_id,
            "folder": folder,
            "periods": periods,
            "parts": parts,
        }
        self._files.write_marker(
            self._marker(change_id), commit | {"settings": self._settings}
        )
        logger.info(
            "Change %d brought %d rows to %s",
            change_id,
            sum(counts.values()),
            self.path,
        )

    def unused_folders(self) -> list[str]:
        """List the data folders the table no longer references, for a retention job to expire.

        Folders of a change that may still be in progress are excluded.
        """
        referenced = set(self._folders(self._parts()))
        pending_prefix = f"_parts/part={self.next_change():012d}"
        stored_paths = self._files.matches(f"{literal_path(self.path)}/_parts/*/*=*")
        names = {path: "/".join(path.split("/")[-3:]) for path in stored_paths}
        return [
            path
            for path, name in names.items()
            if name not in referenced and name < pending_prefix
        ]

    @cached_property
    def _files(self) -> Files:
        return Files(self.spark)

    @cached_property
    def _empty(self) -> DataFrame:
        return create_empty_df(self.spark, f"{self.schema}, {_METADATA_SCHEMA}")

    @property
    def _columns(self) -> list[str]:
        return self._empty.columns[:-2]

    @property
    def _settings(self) -> dict:
        return {name: getattr(self, name) for name in _SETTING_KEYS} | {
            "key": list(self.key)
        }

    @property
    def _column(self) -> str:
        """The name of the partition column."""
        return self.period or "period"

    @property
    def _period_start(self) -> Column:
        if self.period is None:
            return F.lit(None).cast("date")
        return (
            F.col("day")
            if self.period == "day"
            else F.trunc("day", validate_period(self.period))
        )

    def _is_in(self, periods: Iterable[str]) -> Column:
        return F.nvl(self._period_start.cast("string"), F.lit(_NULL_PARTITION)).isin(
            *periods
        )

    def _marker(self, change_id: int) -> str:
        return f"{self.path}/_commits/{change_id:012d}.json"

    def _parts(self) -> dict[str, list[Part]]:
        """Return the parts of each period, oldest first."""
        commit = _read_latest_commit(self._files, self.path)
        if not commit and self._files.last_match(f"{literal_path(self.path)}/[^_.]*"):
            raise FileExistsError(
                f"{self.path} holds data that no commit lists; use a new output"
            )
        if commit and commit["settings"] != self._settings:
            raise ValueError(
                f"{self.path} was created with other settings: {commit['settings']}"
            )
        return {
            p: list(map(Part._make, parts))
            for p, parts in commit.get("parts", {}).items()
        }

    def _row_counts(self, df: DataFrame) -> dict[str, int]:
        counts = df.groupBy(self._period_start).count().collect()
        return {str(start or _NULL_PARTITION): n_rows for start, n_rows in counts}

    def _folders(self, parts_by_period: Mapping[str, Sequence[Part]]) -> list[str]:
        return [
            f"{part.folder}/{self._column}={p}"
            for p, parts in parts_by_period.items()
            for part in parts
        ]

    def _scan(self, parts_by_period: Mapping[str, Sequence[Part]]) -> DataFrame:
        paths = [
            literal_path(f"{self.path}/{folder}")
            for folder in self._folders(parts_by_period)
        ]
        if not paths:
            return self._empty
        schema_df = self._empty.withColumns(
            {"part": F.lit(""), self._column: self._period_start}
        )
        reader = self.spark.read.schema(schema_df.schema).option(
            "basePath", f"{self.path}/_parts"
        )
        return reader.parquet(*paths).select(self._empty.columns)

    def _combined(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self._columns if name not in self.key]
        if self.rule == "latest":
            value_aggs = [F.max_by(name, "_change").alias(name) for name in value_cols]
        else:
            value_aggs = [
                F.call_function(self.rule, name).alias(name) for name in value_cols
            ]
        metadata_aggs = F.max("_change").alias("_change"), F.max_by(
            "_deleted", "_change"
        ).alias("_deleted")
        return df.groupBy(*self.key).agg(*value_aggs, *metadata_aggs)

    def _current_rows(self, parts_by_period: Mapping[str, Sequence[Part]]) -> DataFrame:
        """Read the non-deleted rows, merging by key only in periods with multiple parts."""
        df = self._scan(
            {p: parts for p, parts in parts_by_period.items() if len(parts) == 1}
        )
        if to_merge := {
            p: parts for p, parts in parts_by_period.items() if len(parts) > 1
        }:
            df = df.unionByName(self._combined(self._scan(to_merge)))
        return df.where("_deleted IS NOT TRUE").select(self._columns)

    def _write(
        self,
        df: DataFrame,
        to_compact: Mapping[str, Sequence[Part]],
        full_rewrites: list[str],
        folder: str,
    ) -> None:
        """Write ``df`` merged with ``to_compact``. Fully rewritten periods need no tombstones."""
        if compacted_periods := [
            period for period, parts in to_compact.items() if parts
        ]:
            merge_df = df.where(self._is_in(compacted_periods)).unionByName(
                self._scan(to_compact)
            )
            df = df.where(~self._is_in(compacted_periods)).unionByName(
                self._combined(merge_df)
            )
        df = df.where(F.expr("_deleted IS NOT TRUE") | ~self._is_in(full_rewrites))
        # Rebalance to avoid small files and to split large partitions across tasks.
        df = df.withColumn(self._column, self._period_start).hint(
            "rebalance", self._column
        )
        df.write.partitionBy(self._column).parquet(f"{self.path}/{folder}")


def _read_latest_commit(files: Files, path: str) -> dict:
    """Read the latest fully written commit marker, or return an empty dict if there is none."""
    markers = files.matches_backwards(f"{literal_path(path)}/_commits/*.json")
    return next(filter(None, map(files.read_marker, markers)), {})
