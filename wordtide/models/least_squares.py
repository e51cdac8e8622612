"""Per-group least-squares regression of ``label`` on ``features``, run inside Spark tasks.

A shard often has fewer days than features, leaving the system underdetermined. The fit returns the
solution whose unscaled slopes have minimum norm, with an unpenalized intercept. MLlib's solvers
return a different solution, so the small dense system is solved with NumPy.

Each public function returns a DataFrame of models: the key columns, followed by ``n_rows``,
``intercept`` and ``slopes``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

# With columns scaled to unit norm, singular values below this indicate collinearity.
_RANK_TOLERANCE = 1e-12

# Number of task summaries per intermediate merge, before the final merge for each shard.
_FAN_IN = 256

_VECTOR = pa.list_(pa.float64())
_MODEL_FIELDS = [
    ("n_rows", pa.int64()),
    ("intercept", pa.float64()),
    ("slopes", _VECTOR),
]
_SUMMARY_FIELDS = [("n_rows", pa.int64()), ("mean", _VECTOR), ("factor", _VECTOR)]


@dataclass(frozen=True)
class _Summary:
    """Sufficient statistics for a least-squares fit, bounded in size by the number of columns.

    ``factor`` is the R of a QR decomposition of the centred rows. Unlike the Gram matrix, it can be
    merged without squaring the condition number (Demmel et al. 2012, tall-and-skinny QR).
    """

    n_rows: int
    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "_Summary":
        # Subtracting the first row is exact for counts, so constant columns become exactly zero.
        shifted = rows - rows[0]
        offset = shifted.mean(axis=0)
        return cls(len(rows), rows[0] + offset, _qr_compress(shifted - offset))

    def merge(self, other: "_Summary") -> "_Summary":
        n_rows = self.n_rows + other.n_rows
        mean_diff = other.mean - self.mean
        correction = mean_diff * np.sqrt(self.n_rows * other.n_rows / n_rows)
        factor = _qr_compress(np.vstack([self.factor, other.factor, correction]))
        return _Summary(n_rows, self.mean + mean_diff * (other.n_rows / n_rows), factor)

    def solve(self) -> dict:
        slopes = _solve_min_norm(self.factor[:, :-1], self.factor[:, -1])
        intercept = self.mean[-1] - self.mean[:-1] @ slopes
        return {"n_rows": self.n_rows, "intercept": intercept, "slopes": slopes}


def _solve_min_norm(features: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares slopes, with exactly 0 for all-zero columns.

    Counts of common and rare words can differ by a factor of a billion, which makes ``lstsq`` lose
    most of its precision. Instead, the independent directions are found on unit-norm columns, and
    the norm is then minimized at the original scale, with columns in descending order of norm.
    """
    norms = np.linalg.norm(features, axis=0)
    order = np.argsort(-norms, kind="stable")[: np.count_nonzero(norms)]
    u, singular, vt = np.linalg.svd(
        features[:, order] / norms[order], full_matrices=False
    )
    rank = np.count_nonzero(singular > _RANK_TOLERANCE)
    q, r = np.linalg.qr(vt[:rank].T * norms[order, None])
    slopes = np.zeros(len(norms))
    slopes[order] = q @ np.linalg.solve(r.T, label @ u[:, :rank] / singular[:rank])
    return slopes


def _qr_compress(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def _build_design_matrix(examples: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Build a matrix with one row per example: its features followed by its label."""
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(len(examples), -1)
    )
    return np.column_stack([features, examples["label"].to_numpy()])


def _build_output_schema(
    examples: DataFrame, keys: Sequence[str], fields: list
) -> pa.Schema:
    return pa.schema([*to_arrow_schema(examples.selectExpr(*keys).schema), *fields])


def fit_groups(examples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit one model per group and record its latest training day as ``last_day``.

    Intended for groups whose size is bounded by the date range, such as the days of one series.
    """
    schema = _build_output_schema(
        examples, by, [*_MODEL_FIELDS, ("last_day", pa.date32())]
    )

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("day")
        keys = {name: group[name][0].as_py() for name in by}
        model = _Summary.of(_build_design_matrix(group)).solve() | {
            "last_day": group["day"][-1].as_py()
        }
        return pa.Table.from_pylist([keys | model], schema)

    groups = examples.selectExpr(*by, "day", "features", "label").groupBy(*by)
    return groups.applyInArrow(fit_group, from_arrow_schema(schema))


def fit_expanding_windows(examples: DataFrame) -> DataFrame:
    """Fit a model per ``wanted`` row, keyed by ``step``, on its shard up to and including it."""
    schema = _build_output_schema(examples, ["step"], _MODEL_FIELDS)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("step")
        rows = _build_design_matrix(shard)
        models = [
            {"step": shard["step"][end_idx].as_py()}
            | _Summary.of(rows[: end_idx + 1]).solve()
            for end_idx in np.flatnonzero(shard["wanted"].to_numpy())
        ]
        return pa.Table.from_pylist(models, schema)

    shards = examples.selectExpr(
        "shard", "step", "wanted", "features", "label"
    ).groupBy("shard")
    return shards.applyInArrow(fit_shard, from_arrow_schema(schema))


def _merge_summaries(batches: Iterator[pa.RecordBatch]) -> _Summary:
    summaries = (
        _Summary(
            n_rows.as_py(),
            mean.values.to_numpy(),
            factor.values.to_numpy().reshape(-1, len(mean)),
        )
        for batch in batches
        for n_rows, mean, factor in zip(batch["n_rows"], batch["mean"], batch["factor"])
    )
    return reduce(_Summary.merge, summaries)


def fit_large_shards(examples: DataFrame) -> DataFrame:
    """Fit one model per ``shard``, for shards of any size.

    Each task aggregates its rows map-side into one summary per shard. Only the summaries are
    shuffled, and they are merged in a streaming, two-level tree aggregation.
    """
    summary_schema = _build_output_schema(
        examples, ["shard"], [("branch", pa.int32()), *_SUMMARY_FIELDS]
    )
    model_schema = _build_output_schema(examples, ["shard"], _MODEL_FIELDS)

    def to_record_batch(summary: _Summary, shard: int, branch: int) -> pa.RecordBatch:
        fields = {"shard": shard, "branch": branch, "factor": summary.factor.ravel()}
        return pa.RecordBatch.from_pylist([vars(summary) | fields], summary_schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = {}
        for batch in batches:
            rows = _build_design_matrix(batch)
            shards = batch["shard"].to_numpy()
            for shard in np.unique(shards):
                partial = _Summary.of(rows[shards == shard])
                summaries[shard] = (
                    summaries[shard].merge(partial) if shard in summaries else partial
                )
        for shard, summary in summaries.items():
            yield to_record_batch(
                summary, shard, TaskContext.get().partitionId() // _FAN_IN
            )

    def merge_branch(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(_merge_summaries(batches), key[0].as_py(), key[1].as_py())

    def solve_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        model = {"shard": key[0].as_py()} | _merge_summaries(batches).solve()
        yield pa.RecordBatch.from_pylist([model], model_schema)

    return (
        examples.selectExpr("shard", "features", "label")
        .mapInArrow(summarize_partition, from_arrow_schema(summary_schema))
        .groupBy("shard", "branch")
        .applyInArrow(merge_branch, from_arrow_schema(summary_schema))
        .groupBy("shard")
        .applyInArrow(solve_shard, from_arrow_schema(model_schema))
    )
