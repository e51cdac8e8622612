"""DuckDB reference SQL for the ``areas`` queries that need no matrix algebra."""

from wordtide.queries.shared_sql import (
    AREA_BASELINES,
    AREA_LABELS,
    F_VALUE,
    LINE_COEFFICIENTS,
    P_VALUE,
    REPORT_DAY,
    REVISED_SERIES,
    TOKENS,
    labelled_rows_sql,
    split,
    moment_sums,
    snap_to_zero,
)
from wordtide.queries.study import START_DATE


def _rms_sql(diff_expr: str) -> str:
    return snap_to_zero(f"sqrt(avg(pow({diff_expr}, 2)))")


NEXT_DAY_LABELS = f"WITH {AREA_LABELS} SELECT * FROM area_labels"

SPLIT_SUMMARY = f"""
WITH {AREA_BASELINES}
SELECT area_id, min(day) FILTER (is_test) AS cutoff, n_train, count(*) - n_train AS n_test,
    (100 * n_train // count(*))::INT AS train_pct,
    avg(label) FILTER (is_test) AS test_mean, stddev_pop(label) FILTER (is_test) AS test_sd,
    avg(label) AS all_mean, stddev_pop(label) AS all_sd
FROM area_days GROUP BY area_id, n_train"""

VALUE_SCORES = f"""
WITH {AREA_LABELS},
scores AS (
    SELECT area_id, m, {F_VALUE} AS f_value
    FROM (SELECT area_id, {moment_sums("value", "label")} FROM area_labels GROUP BY area_id))
SELECT area_id, m AS n_days, {snap_to_zero("f_value")} AS f_value, {P_VALUE} AS p_value FROM scores"""

BASELINE_LINES = f"""
WITH {AREA_BASELINES}
SELECT area_id, count(*) AS n_train, {snap_to_zero("any_value(slope)")} AS slope,
    {snap_to_zero("any_value(intercept)")} AS intercept, {_rms_sql("diff")} AS train_rmse
FROM area_fitted WHERE NOT is_test GROUP BY area_id"""

BASELINE_FORECASTS = f"""
WITH {AREA_BASELINES}
SELECT area_id, day, value, label, {snap_to_zero("prediction")} AS prediction, {snap_to_zero("diff")} AS diff,
    {snap_to_zero("ratio")} AS ratio, min(label) OVER (PARTITION BY area_id) AS line_lo,
    max(label) OVER (PARTITION BY area_id) AS line_hi
FROM area_tests"""

BASELINE_ACCURACY = f"""
WITH {AREA_BASELINES}
SELECT area_id, count(*) AS n_test, {_rms_sql("diff")} AS rmse,
    count(*) FILTER (abs(diff) <= 0.1 * abs(label) + 1e-9) AS within_10,
    count(*) FILTER (abs(diff) <= 0.4 * abs(label) + 1e-9) AS within_40,
    count(*) FILTER (abs(diff) <= 0.5 * abs(label) + 1e-9) AS within_50
FROM area_tests GROUP BY area_id"""

RATIO_HISTOGRAMS = f"""
WITH {AREA_BASELINES},
ranges AS (
    SELECT area_id, CASE WHEN max(ratio) - min(ratio) < 1e-9 THEN 0.5 ELSE 0 END AS margin,
        min(ratio) - margin AS a, (max(ratio) + margin - a) / 10 AS w
    FROM area_tests WHERE ratio IS NOT NULL GROUP BY area_id),
filled AS (
    SELECT area_id, least(10, 1 + floor((ratio - a) / w + 1e-9))::INT AS bin, count(*) AS n
    FROM area_tests JOIN ranges USING (area_id) WHERE ratio IS NOT NULL GROUP BY ALL)
SELECT area_id, bin, {snap_to_zero("a + (bin - 1) * w")} AS lo, {snap_to_zero("a + bin * w")} AS hi,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, 11))::INT AS bin FROM ranges)
LEFT JOIN filled USING (area_id, bin)"""

LAG_DIAGNOSTICS = f"""
WITH {AREA_BASELINES}
SELECT area_id, {_rms_sql("prediction - value")} AS to_today, {_rms_sql("diff")} AS to_tomorrow,
    {_rms_sql("value - label")} AS naive_rmse,
    CASE WHEN min(value) < max(value) AND min(label) < max(label)
        THEN {snap_to_zero("corr(value, label)")} END AS r_actual,
    to_tomorrow - to_today > 1e-9 AS lagging
FROM area_tests GROUP BY area_id"""

FORECAST_TRENDS = f"""
WITH {AREA_BASELINES}
SELECT area_id, (step - n_train)::INT AS step, day, unnest(['actual', 'predicted']) AS kind,
    unnest([label::DOUBLE, {snap_to_zero("prediction")}]) AS cases
FROM area_tests"""

WALK_FORWARD = f"""
WITH {AREA_BASELINES},
histories AS (
    SELECT area_id, day, value, label, {moment_sums("value", "label", "OVER earlier")} FROM area_days
    WINDOW earlier AS (
        PARTITION BY area_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT area_id, day, m AS n_train, value, label, {snap_to_zero("intercept + slope * value")} AS prediction
FROM (SELECT *, {LINE_COEFFICIENTS} FROM histories WHERE m > 0)"""

WEEKDAY_ERRORS = f"""
WITH {AREA_LABELS}
SELECT area_id, isodow(label_day)::INT AS weekday, count(*) AS n_test, avg(label) AS label_mean,
    {snap_to_zero("avg(prediction - label)")} AS bias, {_rms_sql("prediction - label")} AS rmse
FROM ({WALK_FORWARD}) JOIN area_labels USING (area_id, day, label) GROUP BY area_id, weekday"""

FIRST_AND_REVISED_LINES = f"""
WITH {REVISED_SERIES},
both_series AS (
    SELECT area_id, 'first' AS figures, day, value FROM area_series
    UNION ALL SELECT area_id, 'revised', day, value FROM revised_series),
both_labels AS ({labelled_rows_sql("both_series", "PARTITION BY area_id, figures")}),
train AS (FROM ({split("both_labels", "PARTITION BY area_id, figures")}) WHERE NOT is_test),
lines AS (
    SELECT area_id, figures, {LINE_COEFFICIENTS}
    FROM (SELECT area_id, figures, {moment_sums("value", "label")} FROM train GROUP BY area_id, figures))
SELECT area_id, figures, count(*) AS n_train, {snap_to_zero("slope")} AS slope,
    {snap_to_zero("intercept")} AS intercept, {_rms_sql("intercept + slope * value - label")} AS train_rmse
FROM train JOIN lines USING (area_id, figures) GROUP BY area_id, figures, slope, intercept"""

RECURSIVE_FORECASTS = f"""
WITH RECURSIVE {AREA_BASELINES},
full_lines AS (
    SELECT area_id, {LINE_COEFFICIENTS}
    FROM (SELECT area_id, {moment_sums("value", "label")} FROM area_days GROUP BY area_id)),
path AS (
    SELECT area_id, 0 AS horizon, max(day) AS day, arg_max(value, day)::DOUBLE AS prediction
    FROM area_series WHERE value IS NOT NULL GROUP BY area_id
    UNION ALL
    SELECT area_id, horizon + 1, day + 1, intercept + slope * prediction
    FROM path JOIN full_lines USING (area_id) WHERE horizon < 14)
SELECT area_id, horizon, day, {snap_to_zero("prediction")} AS prediction FROM path WHERE horizon > 0"""

SELECTED_TERMS = f"""
WITH {TOKENS}, {AREA_LABELS},
days AS (SELECT * FROM area_labels SEMI JOIN texts USING (area_id, day)),
targets AS (
    SELECT area_id, count(*) AS m, sum(label) AS sy,
        m * sum(label::HUGEINT * label) - sy * sy AS syy
    FROM days GROUP BY area_id),
uses AS (
    SELECT area_id, day, term, count(*)::HUGEINT AS x
    FROM post_terms JOIN candidate_terms USING (term) GROUP BY area_id, day, term),
term_sums AS (
    SELECT area_id, term, m, syy, m * sum(x * x) - sum(x) * sum(x) AS sxx,
        m * sum(x * label) - sum(x) * sy AS sxy
    FROM uses JOIN days USING (area_id, day) JOIN targets USING (area_id)
    GROUP BY area_id, term, m, sy, syy),
scores AS (
    SELECT area_id, term, {snap_to_zero("sxy * sxy / (sxx * syy)")} AS r2, m AS n_days
    FROM term_sums WHERE m >= 3 AND sxx > 0 AND syy > 0)
SELECT area_id,
    row_number() OVER (PARTITION BY area_id ORDER BY round(r2, 9) DESC, term DESC)::INT AS rank,
    term, r2, n_days
FROM scores QUALIFY rank <= 100"""

WEEKLY_POINT_IN_TIME_FORECASTS = f"""
WITH {REVISED_SERIES},
origins AS (
    SELECT DISTINCT day AS origin FROM area_series WHERE dayofweek(day) = 0 AND day >= '{START_DATE}'),
arrived AS (
    SELECT *, {REPORT_DAY} AS day FROM (FROM area_cases UNION ALL BY NAME FROM case_revisions)),
known AS (
    SELECT area_id, origin, day, positive_increase AS value
    FROM arrived JOIN origins ON day <= origin AND received_at::DATE <= origin
    QUALIFY row_number() OVER (PARTITION BY area_id, origin, day
        ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1),
lines AS (
    SELECT area_id, origin, m, {LINE_COEFFICIENTS}
    FROM (SELECT area_id, origin, {moment_sums("value", "label")}
        FROM ({labelled_rows_sql("known", "PARTITION BY area_id, origin")})
        WHERE day >= '{START_DATE}' GROUP BY area_id, origin)),
latest AS (
    SELECT area_id, origin, max(day) AS last_day, arg_max(value, day) AS value
    FROM known WHERE value IS NOT NULL GROUP BY area_id, origin),
forecasts AS (FROM lines JOIN latest USING (area_id, origin))
SELECT f.area_id, origin, m AS n_train, last_day, f.value,
    {snap_to_zero("intercept + slope * f.value")} AS prediction, final.value AS actual
FROM forecasts f
ASOF LEFT JOIN revised_series final ON f.area_id = final.area_id AND last_day < final.day"""
