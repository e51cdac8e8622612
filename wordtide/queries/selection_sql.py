"""DuckDB reference SQL for the queries in ``selection``."""

from wordtide.queries.shared_sql import (
    F_VALUE,
    NATIONAL_LABELS,
    P_VALUE,
    TOKENS,
    WORD_COUNTS,
    split,
    moment_sums,
    snap_to_zero,
)

_INPUT_CTES = f"""{WORD_COUNTS}, {NATIONAL_LABELS},
uses AS (SELECT day, term, CASE WHEN n >= 5 THEN n ELSE 0 END::HUGEINT AS x FROM word_counts),
listed_uses AS (SELECT * FROM uses WHERE term IN (SELECT term FROM candidate_terms)),
days AS (SELECT * FROM national_labels WHERE day IN (SELECT day FROM word_rows)),
split_days AS ({split("days")})"""


def _scores_cte(samples_sql: str, counts_table: str = "listed_uses") -> str:
    """Build CTEs that score and rank terms per ``part``; ``samples_sql`` assigns days to parts."""
    return f"""
samples AS ({samples_sql}),
targets AS (
    SELECT part, count(*) AS m, sum(label) AS sy, m * sum(label::HUGEINT * label) - sy * sy AS syy
    FROM samples GROUP BY part),
term_sums AS (
    SELECT part, term, m, syy, count(*) FILTER (x > 0) AS active_days,
        m * sum(x * x) - sum(x) * sum(x) AS sxx, m * sum(x * label) - sum(x) * sy AS sxy
    FROM {counts_table} JOIN samples USING (day) JOIN targets USING (part) GROUP BY part, term, m, sy, syy),
scores AS (SELECT *, {F_VALUE} AS f_value FROM term_sums),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY part ORDER BY round(f_value, 9) DESC, term DESC)::INT AS rank
    FROM scores WHERE f_value IS NOT NULL QUALIFY rank <= 100)"""


_ALL_DAYS_SAMPLE = "SELECT 0 AS part, day, label FROM days"

SELECTED_TERMS = f"""
WITH {_INPUT_CTES}, {_scores_cte(_ALL_DAYS_SAMPLE)}
SELECT rank, term, f_value, {P_VALUE} AS p_value FROM ranked"""

ALL_TERM_SCORES = f"""
WITH {_INPUT_CTES}, {_scores_cte(_ALL_DAYS_SAMPLE, "uses")}
SELECT term, active_days, f_value, {P_VALUE} AS p_value FROM scores"""

VALUE_SCORE = f"""
WITH {_INPUT_CTES},
score AS (SELECT m, {F_VALUE} AS f_value FROM (SELECT {moment_sums("value", "label")} FROM days))
SELECT m AS n_days, f_value, {P_VALUE} AS p_value FROM score WHERE m > 0"""

TERMS_SELECTED_ON_TRAINING_DAYS = f"""
WITH {_INPUT_CTES}, {_scores_cte("SELECT is_test AS part, day, label FROM split_days")}
SELECT rank, term, ranked.f_value AS train_f, test.f_value AS test_f
FROM ranked LEFT JOIN (SELECT * FROM scores WHERE part) test USING (term) WHERE NOT ranked.part"""

_CUMULATIVE_MONTHLY_SAMPLES = """
    SELECT part, day, label FROM split_days
    JOIN (SELECT DISTINCT strftime(day, '%Y-%m') AS part FROM split_days)
    ON strftime(day, '%Y-%m') <= part"""

MONTHLY_SELECTIONS = f"""
WITH {_INPUT_CTES}, {_scores_cte(_CUMULATIVE_MONTHLY_SAMPLES)}
SELECT part AS month, rank, term, f_value,
    count(*) OVER (PARTITION BY term ORDER BY part)::INT AS times_selected
FROM ranked"""

_SAMPLES_BY_LEAD = """
    SELECT (later.day - spoken.day)::INT AS part, spoken.day, later.value AS label
    FROM (SELECT DISTINCT day FROM word_rows) spoken
    JOIN national later ON later.day - spoken.day BETWEEN 1 AND 14 WHERE later.value IS NOT NULL"""

LEAD_CORRELATIONS = f"""
WITH {_INPUT_CTES}, {_scores_cte(_SAMPLES_BY_LEAD)}
SELECT term, part AS lead_days, m AS n_days, {snap_to_zero("sxy / sqrt(sxx * syy)")} AS r
FROM scores WHERE f_value IS NOT NULL"""

SOURCE_AGREEMENT = f"""
WITH {TOKENS}, {WORD_COUNTS},
shared AS (SELECT day FROM texts INTERSECT SELECT day FROM word_counts),
paired AS (
    SELECT term, coalesce(t.n, 0)::HUGEINT AS x, coalesce(w.n, 0)::HUGEINT AS y
    FROM text_counts t FULL JOIN word_counts w USING (day, term)
    WHERE day IN (FROM shared) AND term IN (SELECT term FROM candidate_terms)),
totals AS (
    SELECT term, (SELECT count(*) FROM shared) AS m, sum(x) AS sx, sum(y) AS sy,
        sum(x * x) AS xx, sum(y * y) AS yy, sum(x * y) AS xy
    FROM paired GROUP BY term)
SELECT term, m AS n_days, sx::BIGINT AS n_text, sy::BIGINT AS n_counted,
    (m * xy - sx * sy) / nullif(sqrt(m * xx - sx * sx) * sqrt(m * yy - sy * sy), 0) AS r
FROM totals"""

SELECTED_PHRASES = f"""
WITH {TOKENS}, {NATIONAL_LABELS},
marked AS (
    SELECT row_id, pos, day,
        CASE WHEN length(term) >= 2 AND term NOT IN (FROM stop_words) THEN term END AS word
    FROM tokens WHERE term != ''),
phrases AS (
    SELECT day, word || ' ' || lead(word) OVER (PARTITION BY row_id ORDER BY pos) AS term
    FROM marked),
days AS (SELECT * FROM national_labels WHERE day IN (SELECT day FROM texts)),
uses AS (
    SELECT day, term, count(*)::HUGEINT AS x FROM phrases
    WHERE term IS NOT NULL AND day IN (SELECT day FROM days) GROUP BY day, term),
{_scores_cte(_ALL_DAYS_SAMPLE, "uses")},
common AS (
    SELECT term AS phrase, n, {snap_to_zero("(sxy * sxy)::DOUBLE / (sxx * syy)::DOUBLE")} AS r2
    FROM scores JOIN (SELECT term, sum(x)::BIGINT AS n FROM uses GROUP BY term) USING (term)
    WHERE n >= 5 AND f_value IS NOT NULL)
SELECT row_number() OVER (ORDER BY round(r2, 9) DESC, phrase DESC)::INT AS rank, *
FROM common QUALIFY rank <= 100"""
