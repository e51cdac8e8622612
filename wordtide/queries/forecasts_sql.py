"""DuckDB reference SQL for the ``forecasts`` queries that need no matrix algebra."""

from wordtide.queries.shared_sql import (
    LINE_COEFFICIENTS,
    NATIONAL_LABELS,
    TOKENS,
    WORD_COUNTS,
    feature_vector,
    split,
    moment_sums,
)
from wordtide.queries.study import POSTS_CUTOFF

TRAINING_EXAMPLES = f"""
WITH {WORD_COUNTS}, {NATIONAL_LABELS},
bags AS (
    SELECT day, map(list(term), list(n)) AS bag
    FROM word_counts JOIN feature_terms USING (term) GROUP BY day),
examples AS ({split("national_labels JOIN bags USING (day)")})
SELECT day, step, list_append({feature_vector()}, value::DOUBLE) AS features, label, is_test
FROM examples"""

TEXT_EXAMPLES = f"""
WITH {TOKENS}, {NATIONAL_LABELS},
bags AS (SELECT day, map(list(term), list(n)) AS bag FROM text_counts WHERE n >= 5 GROUP BY day)
SELECT day, {feature_vector(50)} AS features, label, day >= DATE '{POSTS_CUTOFF}' AS is_test,
    avg(label) OVER () AS label_mean, stddev_pop(label) OVER () AS label_sd
FROM national_labels LEFT JOIN bags USING (day) WHERE day IN (SELECT day FROM texts)"""

BASELINE_FORECAST = f"""
WITH {NATIONAL_LABELS}, days AS ({split("national_labels")}),
line AS (SELECT {LINE_COEFFICIENTS} FROM (SELECT {moment_sums("value", "label")} FROM days WHERE NOT is_test)),
tests AS (
    SELECT *, (SELECT intercept FROM line) + (SELECT slope FROM line) * value AS prediction
    FROM days WHERE is_test AND n_train > 0)
SELECT day, value, label, prediction, prediction - label AS diff,
    prediction / nullif(label, 0) AS ratio, n_train, sqrt(avg(diff * diff) OVER ()) AS rmse
FROM tests"""
