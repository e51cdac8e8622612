"""DuckDB reference SQL for the queries in ``quality``."""

from wordtide.queries.shared_sql import (
    AREA_LABELS,
    NATIONAL_LABELS,
    REPORT_DAY,
    REVISED_SERIES,
    TOKENS,
    VALID_COUNT,
    WORD_COUNTS,
    labelled_rows_sql,
    parse_day_sql,
)

SERIES_GAPS = f"""
WITH {AREA_LABELS},
steps AS (
    SELECT *, day - lag(day) OVER by_date - 1 AS gap, lag(value) OVER by_date AS previous
    FROM area_series WINDOW by_date AS (PARTITION BY area_id ORDER BY day)),
sizes AS (SELECT area_id, count(*) AS n_rows FROM area_cases GROUP BY area_id)
SELECT area_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
    last_day - first_day + 1 - n_days AS missing_days, coalesce(max(gap), 0)::INT AS longest_gap,
    count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (value < 0) AS negative_values,
    n_rows - n_days AS repeated_rows,
    count(value + previous) FILTER (gap > 0) AS labels_across_gap
FROM steps JOIN sizes USING (area_id) GROUP BY area_id, n_rows"""

ROW_STATUSES = f"""
WITH checked AS (
    SELECT 'posts' AS source, post_date AS written, NULL AS n,
        CASE WHEN text IS NULL THEN 'no_text' WHEN post_date IS NULL THEN 'no_date'
            WHEN {parse_day_sql("post_date", " ")} IS NULL THEN 'bad_date' ELSE 'ok' END AS status
    FROM posts
    UNION ALL
    SELECT 'unigrams', count_date, n,
        CASE WHEN word1 || n || count_date IS NULL THEN 'missing_field'
            WHEN NOT {VALID_COUNT} THEN 'bad_count'
            WHEN {parse_day_sql("count_date", "T")} IS NULL THEN 'bad_date' ELSE 'ok' END
    FROM unigrams)
SELECT source, status, count(*) AS n_rows,
    CASE status WHEN 'bad_date' THEN min(written) WHEN 'bad_count' THEN min(n) END AS example
FROM checked GROUP BY source, status"""

DAY_COVERAGE = f"""
WITH {TOKENS}, {WORD_COUNTS}, {NATIONAL_LABELS}
SELECT day, coalesce(p.n, 0) AS post_rows, coalesce(w.n, 0) AS unigram_rows,
    national.day IS NOT NULL AS reported, day IN (SELECT day FROM national_labels) AS labelled,
    post_rows + unigram_rows > 0 AND day NOT IN (SELECT day FROM national_labels) AS lost
FROM (SELECT day, count(*) AS n FROM texts WHERE day IS NOT NULL GROUP BY day) p
FULL JOIN (SELECT day, count(*) AS n FROM word_rows GROUP BY day) w USING (day)
FULL JOIN national USING (day)"""

ARRIVAL_DELAYS = f"""
WITH {TOKENS}, {WORD_COUNTS},
arrivals AS (
    SELECT 'posts' AS source, day, received_at FROM texts WHERE day IS NOT NULL
    UNION ALL SELECT 'unigrams', day, received_at FROM word_rows
    UNION ALL SELECT 'area_cases', {REPORT_DAY}, received_at
        FROM (SELECT DISTINCT * FROM area_cases))
SELECT source, delay_days, count(*) AS n_rows, max(share) AS share_arrived
FROM (SELECT source, (received_at::DATE - day)::INT AS delay_days,
    cume_dist() OVER (PARTITION BY source ORDER BY delay_days) AS share FROM arrivals)
GROUP BY source, delay_days"""

ACCOUNT_CONCENTRATION = f"""
WITH {TOKENS},
uses AS (
    SELECT term, user_name, count(*) AS own, own / sum(own) OVER (PARTITION BY term) AS share
    FROM post_terms JOIN feature_terms USING (term)
    WHERE user_name IS NOT NULL GROUP BY term, user_name)
SELECT term, sum(own)::BIGINT AS n, count(*) AS n_accounts,
    first(user_name ORDER BY own DESC, user_name) AS top_account, max(share) AS top_share,
    1 / sum(share * share) AS effective_accounts
FROM uses GROUP BY term"""

COUNTS_KNOWN_NEXT_DAY = f"""
WITH {WORD_COUNTS}
SELECT day, term, coalesce(sum(n) FILTER (received_at::DATE <= day + 1), 0)::BIGINT AS n_known,
    sum(n)::BIGINT AS n_final, max(received_at)::DATE AS complete_on
FROM word_rows JOIN feature_terms USING (term) GROUP BY day, term"""

LABEL_CHANGES = f"""
WITH {REVISED_SERIES}, revised_labels AS ({labelled_rows_sql("revised_series", "PARTITION BY area_id")})
SELECT area_id, day,
    CASE WHEN o.value IS NULL THEN 'added'
        WHEN r.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.value AS old_value, o.label AS old_label, r.value AS new_value, r.label AS new_label
FROM area_labels o FULL JOIN revised_labels r USING (area_id, day)
WHERE o.value IS DISTINCT FROM r.value OR o.label IS DISTINCT FROM r.label"""
