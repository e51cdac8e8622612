"""Exact nearest-neighbour search over terms, by correlation of their daily counts."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.cluster import materialize
from wordtide.functions.statistics import score_sort_key
from wordtide.operators.profiles import (
    to_dense_matrix,
    standardize,
    build_term_profiles,
)
from wordtide.operators.series import with_step

TERMS_PER_BLOCK = 1500


def _best_match_per_row(
    terms: pa.ChunkedArray, candidates: pa.ChunkedArray, r: np.ndarray
) -> pa.Table:
    """Return each row's best match at nine decimals; ties go to the first sorted candidate."""
    best_idx = np.rint(r * 1e9).argmax(axis=1) if r.size else np.zeros(0, dtype=int)
    row_idx = np.arange(len(best_idx))
    matches = pa.table(
        {
            "term": terms.take(row_idx),
            "partner": candidates.take(best_idx),
            "r": r[row_idx, best_idx],
        }
    )
    return matches.filter(np.isfinite(r[row_idx, best_idx]))


def find_most_correlated_terms(
    counts: DataFrame, terms_per_block: int = TERMS_PER_BLOCK
) -> DataFrame:
    """Return each non-constant term's highest daily count correlation as ``(term, partner, r)``.

    Terms are hashed into fixed-size blocks, and each tile (a pair of blocks) is one matrix product
    in one task. A tile returns only its best match per term, so all pairs are compared without
    being emitted or shuffled. Ties are broken by ascending ``partner``.
    """
    days = materialize(with_step(counts.select("day").distinct()))
    profiles = materialize(build_term_profiles(counts, days))
    n_days = days.count()
    n_blocks = max(1, math.ceil(profiles.count() / terms_per_block))

    def find_tile_matches(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("term")
        is_varying, scaled = standardize(to_dense_matrix(tile, n_days))
        terms = tile["term"].filter(is_varying)
        block_ids = tile["block"].to_numpy()[is_varying]
        left_mask, right_mask = (block_ids == block_id.as_py() for block_id in key)
        r = np.clip(scaled[left_mask] @ scaled[right_mask].T / n_days, -1, 1)
        if key[0] == key[1]:
            np.fill_diagonal(r, -np.inf)
            return _best_match_per_row(terms, terms, r)
        return pa.concat_tables(
            [
                _best_match_per_row(
                    terms.filter(left_mask), terms.filter(right_mask), r
                ),
                _best_match_per_row(
                    terms.filter(right_mask), terms.filter(left_mask), r.T
                ),
            ]
        )

    return (
        profiles.selectExpr("*", f"pmod(xxhash64(term), {n_blocks}) AS block")
        .selectExpr("*", f"explode(sequence(0L, {n_blocks - 1})) AS other")
        .selectExpr(
            "term",
            "uses",
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .groupBy("low", "high")
        .applyInArrow(find_tile_matches, "term string, partner string, r double")
        .groupBy("term")
        .agg(F.min(F.struct(-score_sort_key("r"), "partner", "r")).alias("best"))
        .selectExpr("term", "best.partner", "best.r")
    )
