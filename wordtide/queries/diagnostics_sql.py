"""DuckDB reference SQL for the ``diagnostics`` queries that need no fitted model."""

from wordtide.queries.forecasts_sql import TRAINING_EXAMPLES

SPLIT_SUMMARY = f"""
SELECT min(day) FILTER (is_test) AS cutoff, count(*) FILTER (NOT is_test) AS n_train,
    count(*) - n_train AS n_test, (100 * n_train // count(*))::INT AS train_pct,
    avg(label) FILTER (is_test) AS test_mean, stddev_pop(label) FILTER (is_test) AS test_sd,
    avg(label) AS all_mean, stddev_pop(label) AS all_sd
FROM ({TRAINING_EXAMPLES}) HAVING count(*) > 0"""

SHARD_SIZES = f"""
SELECT step % 4 AS shard, count(*) AS n_rows
FROM ({TRAINING_EXAMPLES}) WHERE NOT is_test GROUP BY shard"""
