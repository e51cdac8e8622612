"""Tests for column expressions against hand-computed values and Python reference code."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.support import assert_rows, make_df
from wordtide.functions import statistics
from wordtide.functions.parsing import parse_compact_day, parse_count, parse_day
from wordtide.functions.text import terms_of
from wordtide.functions.vectors import nested_literal, dense_vector, dot
from wordtide.operators.tokens import annotated_tokens, bag_per_post

TEXTS = st.lists(st.text("aAbz09   \n\t #-'éİ😷", max_size=25), min_size=1, max_size=60)


def apply(spark, expression, data_type, values):
    result_df = make_df(spark, f"x {data_type}", zip(values)).select(expression)
    return [row[0] for row in result_df.collect()]


def evaluate_on_pairs(spark, pairs, *expressions):
    moments_df = make_df(spark, "x bigint, y bigint", pairs).agg(
        *statistics.moments("x", "y")
    )
    return tuple(moments_df.select(*expressions).first())


def test_tokenizer_strips_only_leading_and_trailing_symbols(spark):
    # These posts are synthetic.
    cases = {
        "Masks WORK! #Zorvid19 @who": ["masks", "work", "zorvid19", "who"],
        'a UK  says "stay-home", ok?': ["uk", "says", "stay-home", "ok"],
        "new\ncases café 😷": ["new\ncases", "caf"],
        "(https://example.org/Ab1)": ["https://example.org/ab1"],
        "!!! ": [],
        None: None,
    }
    assert apply(spark, terms_of("x", 2), "string", cases) == list(cases.values())


@settings(max_examples=15, deadline=None, database=None)
@given(texts=TEXTS, min_length=st.integers(1, 4))
def test_tokenizer_matches_python_reference(spark, texts, min_length):
    expected = [brute.extract_terms(text, min_length) for text in texts]
    assert apply(spark, terms_of("x", min_length), "string", texts) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(texts=TEXTS)
def test_bag_of_words_matches_kept_token_counts(spark, texts):
    posts_df = make_df(spark, "post_id bigint, text string", enumerate(texts))
    stop_words_df = make_df(spark, "word string", [("aa",), ("aa",)])
    expected = [
        (post_id, term, n)
        for post_id, text in enumerate(texts)
        for term, n in Counter(brute.extract_terms(text, 2, {"aa"})).items()
    ]
    tokens_df = annotated_tokens(posts_df, stop_words_df).where("status = 'kept'")
    assert_rows(bag_per_post(posts_df, stop_words_df), expected)
    assert_rows(tokens_df.groupBy("post_id", "token").count(), expected)


def test_long_post_is_counted_without_truncation(spark):
    words_expr = "transform(sequence(1, 200000), i -> concat('w', (i + id) % 50000))"
    posts_df = spark.range(1).selectExpr(
        "id AS post_id", f"array_join({words_expr}, ' ') AS text"
    )
    term_counts_df = bag_per_post(posts_df, make_df(spark, "word string", []))
    assert_rows(term_counts_df.groupBy("n").count(), [(4, 50_000)])


def test_parse_day_requires_iso_date_and_ignores_time(spark):
    valid = [
        "2020-02-29",
        "2020-02-29T23:30:00-05:00",
        "2020-02-29T",
        "2020-02-29Tnoon",
    ]
    invalid = ["2021-02-29", "2020-2-29", "2020-02"]
    invalid += [" 2020-02-29", "2020-02-29 10:00", "2020-02-29\n"]
    invalid += ["0000-01-01", "+2020-02-29", "2020-02-290", "٢٠٢٠-٠٢-٢٩", "", None]
    parsed_days = apply(spark, parse_day(F.col("x"), "T"), "string", valid + invalid)
    assert parsed_days == [date(2020, 2, 29)] * len(valid) + [None] * len(invalid)


def test_parse_count_requires_one_to_nine_digits(spark):
    cases = {"0": 0, "03": 3, "999999999": 999_999_999}
    cases |= dict.fromkeys(
        ["1000000000", "3.0", "1e+05", "-1", "+1", " 1", "1\n", "٣", "", None]
    )
    assert apply(spark, parse_count(F.col("x")), "string", cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("impossible", [20200631, None])
def test_parse_compact_day_raises_on_invalid_date(spark, impossible):
    assert apply(spark, parse_compact_day("x"), "bigint", [20200229]) == [
        date(2020, 2, 29)
    ]
    with pytest.raises(PySparkException, match="(?i)date"):
        apply(spark, parse_compact_day("x"), "bigint", [impossible])


def test_dense_vector_indexes_entries_and_fills_zeros(spark):
    vector = dense_vector(F.col("x"), 3)
    data_type = "array<struct<pos int, n bigint>>"
    entries = [[(2, 2), (0, 7)], [(1, 4)], []]
    assert apply(spark, vector, data_type, entries) == [[7, 0, 2], [0, 4, 0], [0, 0, 0]]
    dot_product = dot(vector, nested_literal([1, 10, 0.5], "array<double>"))
    assert apply(spark, dot_product, data_type, entries) == [8, 40, 0]


def test_linear_fit_and_f_statistic_on_four_points(spark):
    pairs = [(10, 20), (20, 40), (40, 30), (30, 50)]
    expressions = (
        statistics.line_slope(),
        statistics.line_intercept(),
        statistics.f_value(),
    )
    assert evaluate_on_pairs(spark, pairs, *expressions) == (0.4, 25, 8 / 21)


@pytest.mark.parametrize("offset", [0, 10**9])
def test_perfect_fit_is_detected_regardless_of_offset(spark, offset):
    pairs = [(offset + x, 7 - 3 * x) for x in (1, 2, 4, 9, 11, 12, 30)]
    expressions = (statistics.f_value(), statistics.pearson_r(), statistics.line_rmse())
    assert evaluate_on_pairs(spark, pairs, *expressions) == (math.inf, -1, 0)


@pytest.mark.parametrize(
    "pairs", [[(3, 1), (3, 2), (3, 6)], [(1, 3), (2, 3), (6, 3)], [(1, 3)]]
)
def test_zero_variance_gives_zero_slope_and_null_f_statistic(spark, pairs):
    expressions = (
        statistics.line_slope(),
        statistics.line_intercept(),
        statistics.f_value(),
    )
    assert evaluate_on_pairs(spark, pairs, *expressions) == (0, 3, None)


def test_large_counts_do_not_overflow(spark):
    pairs = np.random.default_rng(0).integers(0, 2**62, (20, 2))
    (r,) = evaluate_on_pairs(spark, pairs.tolist(), statistics.pearson_r())
    assert r == pytest.approx(np.corrcoef(pairs.T)[0, 1])


def test_p_values_match_published_tables_and_closed_forms(spark):
    # The first four are the 5% critical values of F(1, 1), F(1, 5), F(1, 10) and F(1, 120).
    cases = [
        (161.448, 3, 0.05),
        (6.60789, 7, 0.05),
        (4.96460, 12, 0.05),
        (3.92012, 122, 0.05),
    ]
    cases += [(8 / 21, 4, 0.6), (1e40, 4, 1e-40)]
    cases += [(0.0, 9, 1.0), (math.inf, 9, 0.0), (None, 2, None)]
    scores_df = make_df(
        spark, "f_value double, n_days bigint", [case[:2] for case in cases]
    )
    assert_rows(scores_df.select("*", statistics.p_value()), cases, tolerance=1e-5)
