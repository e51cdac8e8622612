"""Building blocks of the DuckDB statements that check the queries.

They expect each table of a dataset as a view under its own name. They are written for clarity and
by other means than the library uses: text is split and stripped, and sums are exact integers.
"""

from wordtide.queries.study import START_DATE


def parse_day_sql(column: str, separator: str) -> str:
    """The valid date before any ``separator`` in a text column."""
    part = f"split_part({column}, '{separator}', 1)"
    well_formed = rf"regexp_full_match({part}, '\d\d\d\d-\d\d-\d\d')"
    return f"CASE WHEN {well_formed} THEN try_cast({part} AS DATE) END"


def snap_to_zero(expression: str) -> str:
    """The expression, or 0 if it is within 1e-9 of that."""
    return f"CASE WHEN abs({expression}) < 1e-9 THEN 0 ELSE {expression} END"


def labelled_rows_sql(series: str, partition: str = "") -> str:
    """The rows of ``series`` that have a value and a next value."""
    return f"""
    SELECT *, lead(value) OVER by_date AS label, lead(day) OVER by_date AS label_day
    FROM {series} WINDOW by_date AS ({partition} ORDER BY day)
    QUALIFY value IS NOT NULL AND label IS NOT NULL"""


def split(days: str, partition: str = "") -> str:
    """``days`` from the study's start on, the first 80% of them for training."""
    return f"""
    SELECT *, (row_number() OVER ({partition} ORDER BY day) - 1)::INT AS step,
        count(*) OVER ({partition}) * 4 // 5 AS n_train, step >= n_train AS is_test
    FROM {days} WHERE day >= DATE '{START_DATE}'"""


def moment_sums(x: str, y: str, over: str = "") -> str:
    """Exact sums ``m``, ``sx``, ``sy``, and ``m`` times the centred ``sxx``, ``syy``, ``sxy``."""
    return f"""
        count(*) {over} AS m, sum({x}) {over} AS sx, sum({y}) {over} AS sy,
        m * sum({x}::HUGEINT * {x}) {over} - sx * sx AS sxx,
        m * sum({y}::HUGEINT * {y}) {over} - sy * sy AS syy,
        m * sum({x}::HUGEINT * {y}) {over} - sx * sy AS sxy"""


REPORT_DAY = "strptime(report_date::VARCHAR, '%Y%m%d')::DATE"

VALID_COUNT = "regexp_full_match(n, '[0-9]{1,9}')"

F_VALUE = """CASE WHEN m < 3 OR sxx = 0 OR syy = 0 THEN NULL
    WHEN sxx * syy = sxy * sxy THEN 'inf'::DOUBLE
    ELSE (m - 2) * (sxy * sxy)::DOUBLE / (sxx * syy - sxy * sxy)::DOUBLE END"""

# The incomplete beta function as a power series, in whichever of its two forms converges quickly.
P_VALUE = """CASE WHEN f_value = 0 THEN 1 WHEN isinf(f_value) THEN 0
    WHEN f_value <= 10 THEN 1 - list_sum([
        exp(lgamma((m - 1) / 2 + j) - lgamma(j + 1.5) - lgamma(m / 2 - 1)
            + (j + 0.5) * ln(f_value / (m - 2 + f_value))
            + (m / 2 - 1) * ln((m - 2) / (m - 2 + f_value))) FOR j IN range(500)])
    WHEN f_value > 10 THEN list_sum([
        exp(lgamma((m - 1) / 2 + j) - lgamma(m / 2 + j) - lgamma(0.5)
            + 0.5 * ln(f_value / (m - 2 + f_value))
            + (m / 2 - 1 + j) * ln((m - 2) / (m - 2 + f_value))) FOR j IN range(4 * m + 50)])
    END"""

TOKENS = f"""
texts AS (SELECT *, {parse_day_sql("post_date", " ")} AS day, row_number() OVER () AS row_id
    FROM posts WHERE text IS NOT NULL),
pieces AS (
    SELECT row_id, post_id, user_name, area_id, day, unnest(parts) AS piece,
        (generate_subscripts(parts, 1) - 1)::INT AS pos
    FROM (SELECT *, string_split(lower(replace(text, chr(304), 'i' || chr(775))), ' ') AS parts
        FROM texts)),
tokens AS (SELECT *, regexp_replace(piece, '^[^a-z0-9]+|[^a-z0-9]+$', '', 'g') AS term FROM pieces),
post_terms AS (
    SELECT * FROM tokens WHERE length(term) >= 2 AND term NOT IN (SELECT word FROM stop_words)),
text_counts AS (
    SELECT day, term, count(*) AS n FROM post_terms WHERE day IS NOT NULL GROUP BY day, term)"""

WORD_COUNTS = f"""
word_rows AS (
    SELECT * FROM (
        SELECT word1 AS term, try_cast(n AS BIGINT) AS n, {parse_day_sql("count_date", "T")} AS day,
            file_name, received_at
        FROM unigrams WHERE word1 IS NOT NULL AND {VALID_COUNT})
    WHERE day IS NOT NULL),
word_counts AS (SELECT day, term, sum(n)::BIGINT AS n FROM word_rows GROUP BY day, term)"""

NATIONAL_LABELS = f"""
national AS (SELECT {REPORT_DAY} AS day, positive_increase AS value FROM daily_cases),
national_labels AS ({labelled_rows_sql("national")})"""

AREA_LABELS = f"""
area_series AS (
    SELECT DISTINCT area_id, {REPORT_DAY} AS day, positive_increase AS value FROM area_cases),
area_labels AS ({labelled_rows_sql("area_series", "PARTITION BY area_id")})"""

LINE_COEFFICIENTS = """CASE WHEN sxx = 0 THEN 0 ELSE sxy / sxx END AS slope,
    CASE WHEN sxx = 0 THEN sy / m ELSE (sy * sxx - sx * sxy) / (m * sxx) END AS intercept"""

AREA_BASELINES = f"""{AREA_LABELS},
area_days AS ({split("area_labels", "PARTITION BY area_id")}),
area_lines AS (
    SELECT area_id, {LINE_COEFFICIENTS}
    FROM (SELECT area_id, {moment_sums("value", "label")}
        FROM area_days WHERE NOT is_test GROUP BY area_id)),
area_fitted AS (
    SELECT *, intercept + slope * value AS prediction, prediction - label AS diff,
        prediction / nullif(label, 0) AS ratio
    FROM area_days JOIN area_lines USING (area_id)),
area_tests AS (SELECT * FROM area_fitted WHERE is_test)"""

REVISED_SERIES = f"""{AREA_LABELS},
winners AS (
    SELECT area_id, {REPORT_DAY} AS day, positive_increase, revision_id FROM case_revisions
    QUALIFY row_number() OVER (
        PARTITION BY area_id, report_date ORDER BY revised_at DESC, revision_id DESC) = 1),
revised_series AS (
    SELECT area_id, day,
        CASE WHEN revision_id IS NULL THEN s.value ELSE positive_increase END AS value, revision_id,
        CASE WHEN revision_id IS NULL THEN 'kept'
            WHEN s.day IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM area_series s FULL JOIN winners USING (area_id, day))"""


def feature_vector(first: int | None = None) -> str:
    """The counts in a map ``bag`` of all the feature terms, or of the ``first`` ones, in order."""
    limit = f"LIMIT {first}" if first else ""
    kept = f"FROM feature_terms ORDER BY term_pos {limit}"
    terms = f"SELECT list(term ORDER BY term_pos) FROM ({kept})"
    return f"[coalesce(bag[wanted], 0)::DOUBLE FOR wanted IN ({terms})]"
