"""Top-k rankings. Ties are always broken by term, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.statistics import score_sort_key

# Spark only pushes a rank limit down to each task if the limit is at most this threshold.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 64


def top_rows(
    df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows in ``order``, overall or per group, with a 1-based ``rank``.

    Spark limits each task to its top rows before the shuffle. If ``k`` exceeds the threshold for
    that optimization, groups are first ranked in salted buckets, so no task sorts an entire group.
    """

    def rank_and_limit(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return rows.select(rank.alias("rank"), "*").where(f"rank <= {k}")

    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df = rank_and_limit(df, *by, F.pmod(F.hash(*df.columns), _SALT_BUCKETS)).drop(
            "rank"
        )
    return rank_and_limit(df, *by)


def top_terms_by_count(totals: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` terms by ``n``, breaking ties by ascending term."""
    return top_rows(totals, [F.desc("n"), F.asc("term")], k, by)


def top_terms_by_score(
    scores: DataFrame, score_col: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` terms by non-null ``score_col``, breaking ties by descending term."""
    order = [score_sort_key(score_col).desc(), F.desc("term")]
    return top_rows(scores.where(f"{score_col} IS NOT NULL"), order, k, by)
