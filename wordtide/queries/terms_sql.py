"""DuckDB reference SQL for the queries in ``terms``."""

from wordtide.queries.shared_sql import TOKENS, VALID_COUNT, WORD_COUNTS

TEXT_VOCABULARY = f"""
WITH {TOKENS}
SELECT row_number() OVER (ORDER BY count(*) DESC, term)::INT AS rank, term, count(*) AS n
FROM post_terms WHERE length(term) >= 3 GROUP BY term QUALIFY rank <= 2000"""

COUNT_VOCABULARY = f"""
WITH totals AS (
    SELECT word1 AS term, sum(try_cast(n AS BIGINT))::BIGINT AS n
    FROM unigrams WHERE COLUMNS(*) IS NOT NULL AND {VALID_COUNT} GROUP BY word1)
SELECT row_number() OVER (ORDER BY n DESC, term)::INT AS rank, term, n
FROM totals QUALIFY rank <= 5000"""

BOTH_VOCABULARIES = f"""
WITH text_list AS ({TEXT_VOCABULARY}), count_list AS ({COUNT_VOCABULARY})
SELECT term, t.rank AS text_rank, t.n AS text_n, c.rank AS count_rank, c.n AS count_n
FROM text_list t FULL JOIN count_list c USING (term)"""

VOCABULARY_COVERAGE = f"""
WITH {WORD_COUNTS}
SELECT day, sum(n)::BIGINT AS n_all,
    coalesce(sum(n) FILTER (term_pos IS NOT NULL), 0)::BIGINT AS n_listed,
    count(term_pos) AS terms_listed, n_listed / nullif(n_all, 0) AS coverage,
    first(term ORDER BY n DESC, term) FILTER (term_pos IS NULL) AS top_unlisted
FROM word_counts LEFT JOIN candidate_terms USING (term) GROUP BY day"""

WEEKLY_TRENDING_TERMS = f"""
WITH {WORD_COUNTS},
weekly AS (
    SELECT date_trunc('week', day)::DATE AS week, term, sum(n)::BIGINT AS n
    FROM word_counts ANTI JOIN candidate_terms USING (term) GROUP BY ALL),
compared AS (
    SELECT this.week, this.term, this.n, coalesce(sum(past.n), 0) / 4 AS usual
    FROM weekly this
    LEFT JOIN weekly past ON past.term = this.term AND this.week - past.week BETWEEN 7 AND 28
    GROUP BY ALL)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY n - usual DESC, term)::INT AS rank,
    term, n, usual, n - usual AS rise
FROM compared WHERE n > usual QUALIFY rank <= 20"""

POST_TOKENS = f"""
WITH {TOKENS}
SELECT post_id, pos, term AS token,
    CASE WHEN length(term) = 1 THEN 'short'
        WHEN term IN (SELECT word FROM stop_words) THEN 'stop' ELSE 'kept' END AS status
FROM tokens WHERE term <> ''"""

POST_BAGS = f"""
WITH {TOKENS}
SELECT post_id, term, count(*) AS n FROM post_terms GROUP BY row_id, post_id, term"""

CORPUS_FREQUENCIES = f"""
WITH {TOKENS}
SELECT term, count(*) AS n, count(DISTINCT post_id) AS n_posts
FROM post_terms WHERE length(term) >= 3 GROUP BY term"""

TERM_SUMMARIES = f"""
WITH {WORD_COUNTS}
SELECT term, sum(c.n)::BIGINT AS n, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
    first(day ORDER BY c.n DESC, day) AS peak_day, max(c.n) AS peak_n
FROM word_counts c GROUP BY term"""


def _daily_bags_sql(counts_table: str, source_table: str) -> str:
    return f"""
SELECT day, term, coalesce(n, 0) AS n
FROM (SELECT DISTINCT day FROM {source_table} WHERE day IS NOT NULL)
LEFT JOIN (SELECT * FROM {counts_table} WHERE n >= 5) USING (day)"""


DAILY_TEXT_BAGS = f"WITH {TOKENS} {_daily_bags_sql('text_counts', 'texts')}"

DAILY_UNIGRAM_BAGS = f"WITH {WORD_COUNTS} {_daily_bags_sql('word_counts', 'word_rows')}"

MERGED_BAGS = f"""
WITH {TOKENS}, {WORD_COUNTS}
SELECT day, term, coalesce(t.n, 0) AS n_text, coalesce(w.n, 0) AS n_counted, n_text + n_counted AS n
FROM text_counts t FULL JOIN word_counts w USING (day, term)"""

DAILY_TOP_TERMS = f"""
WITH {WORD_COUNTS}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, term)::INT AS rank, term, n,
    n / nullif(sum(n) OVER (PARTITION BY day), 0) AS share
FROM word_counts WHERE term NOT IN (SELECT word FROM stop_words) QUALIFY rank <= 20"""
