"""Unit tests for operators on small, hand-computed cases."""

from datetime import date, datetime, time

import numpy as np
import pytest

from tests.support import assert_rows, to_compact_date, day, make_df
from wordtide import cluster
from wordtide.models import baseline, linear
from wordtide.models.least_squares import fit_groups, fit_large_shards
from wordtide.operators import (
    counts,
    evaluation,
    examples,
    ranking,
    scoring,
    series,
    vocabulary,
)
from wordtide.operators.revisions import point_in_time_series

COUNT_SCHEMA = "day date, term string, n bigint"
REPORT_SCHEMA = "report_date bigint, positive_increase bigint"
EXAMPLE_SCHEMA = (
    "day date, step int, features array<double>, label bigint, is_test boolean"
)


@pytest.fixture
def daily(spark):
    rows = [
        (day(0), "mask", 5),
        (day(0), "virus", 4),
        (day(1), "other", 5),
        (day(2), "virus", 7),
    ]
    return make_df(spark, COUNT_SCHEMA, rows)


@pytest.fixture
def days(spark):
    return make_df(
        spark,
        "day date, value bigint, label bigint",
        [(day(i), i, 9) for i in range(4)],
    )


def make_predictions_df(spark, predicted, labels):
    rows = [
        (day(i), float(p), label) for i, (p, label) in enumerate(zip(predicted, labels))
    ]
    return make_df(spark, "day date, prediction double, label bigint", rows)


def test_labels_span_date_gaps_but_not_null_values(spark):
    values = {9: 1, 6: 60, 4: 50, 3: None, 2: -4, 1: 0, 0: 10}
    reports_df = make_df(
        spark,
        REPORT_SCHEMA,
        [(to_compact_date(day(i)), value) for i, value in values.items()] * 2,
    )
    expected = [(0, 10, 0, 1), (1, 0, -4, 2), (4, 50, 60, 6), (6, 60, 1, 9)]
    assert_rows(
        series.labelled_days(reports_df),
        [(day(i), value, label, day(j)) for i, value, label, j in expected],
    )


@pytest.mark.parametrize(
    ("n_days", "fraction", "n_train"),
    [(245, 0.8, 196), (100, 0.29, 29), (1, 0.8, 0), (3, 1, 3)],
)
def test_split_floors_train_size_using_exact_fraction(spark, n_days, fraction, n_train):
    dates_df = make_df(spark, "day date", zip(map(day, range(n_days))))
    split_df = series.split_by_fraction(dates_df, fraction)
    assert_rows(split_df, [(day(i), i, n_train, i >= n_train) for i in range(n_days)])


def test_baseline_forecast_on_six_reports(spark):
    values = {6: 60, 4: 50, 3: 30, 2: 40, 1: 20, 0: 10}
    reports_df = make_df(
        spark,
        REPORT_SCHEMA,
        [(to_compact_date(day(i)), value) for i, value in values.items()],
    )
    split_df = series.split_by_fraction(series.labelled_days(reports_df))
    errors_df = evaluation.with_rmse(
        evaluation.with_errors(baseline.forecast(split_df))
    )
    expected = [(day(4), 45.0, -15.0, 0.75, 15.0)]
    assert_rows(
        errors_df.select("day", "prediction", "diff", "ratio", "rmse"), expected
    )
    expected_summary = [(date(2020, 3, 5), 4, 1, 80, 60.0, 0.0, 40.0, 200**0.5)]
    assert_rows(evaluation.split_summary(split_df), expected_summary)


def test_count_examples_drop_days_without_feature_terms(daily, days):
    terms = ["virus", "mask"]
    examples_df = examples.build_count_examples(
        counts.sum_listed_terms(daily, terms), days, terms
    )
    assert_rows(
        examples_df.select("day", "features"),
        [(day(0), [4, 5, 0]), (day(2), [7, 0, 2])],
    )


def test_text_examples_zero_fill_rare_terms_and_days_without_feature_terms(daily, days):
    terms = ["virus", "mask"]
    examples_df = examples.build_text_examples(
        counts.sum_listed_terms(daily, terms), days, terms
    )
    expected = [(day(0), [0, 5]), (day(1), [0, 0]), (day(2), [7, 0])]
    assert_rows(examples_df.select("day", "features"), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, cluster.BROADCAST_BYTES])
def test_term_sums_match_with_and_without_broadcast(
    spark, daily, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", broadcast_bytes)
    dirty_terms_df = make_df(spark, "term string", [("mask",), (None,), ("mask",)])
    totals_df = counts.sum_listed_terms(daily.union(daily), dirty_terms_df)
    expected = [(0, "mask", 10), (0, None, 8), (1, None, 10), (2, None, 14)]
    assert_rows(totals_df, [(day(i), term, n, 2) for i, term, n in expected])


@pytest.mark.parametrize("broadcast_bytes", [0, cluster.BROADCAST_BYTES])
def test_document_frequency_deduplicates_by_post_id(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", broadcast_bytes)
    # Synthetic posts: post 1 was fetched twice unchanged and once after an edit.
    rows = [
        (1, "mask mask"),
        (1, "mask mask"),
        (1, "the mask fever"),
        (2, "mask"),
        (3, None),
    ]
    posts_df = make_df(spark, "post_id bigint, text string", rows)
    frequencies_df = vocabulary.corpus_frequencies(
        posts_df, make_df(spark, "word string", [("the",)])
    )
    assert_rows(frequencies_df, [("mask", 6, 2), ("fever", 1, 1)])


def test_ties_break_by_code_point_ascending_for_counts_descending_for_scores(spark):
    rows = [
        ("a", 1, 2.0),
        ("Z", 1, 2.0),
        ("～", 1, 2 + 1e-12),
        ("😷", 1, 2.0),
        ("x", 0, None),
    ]
    terms_df = make_df(spark, "term string, n bigint, score double", rows)
    assert [row.term for row in ranking.top_terms_by_count(terms_df, 3).collect()] == [
        "Z",
        "a",
        "～",
    ]
    top_by_score = ranking.top_terms_by_score(terms_df, "score", 9).collect()
    assert [row.term for row in top_by_score] == ["😷", "～", "a", "Z"]


def test_sparse_scores_match_dense_correlation(spark):
    rng = np.random.default_rng(1)
    matrix = rng.poisson(0.7, (12, 30))
    labels = rng.integers(-50, 900, 30)
    count_rows = [
        (day(int(i)), f"t{t}", int(matrix[t, i])) for t, i in np.argwhere(matrix)
    ]
    labels_df = make_df(
        spark, "day date, label bigint", zip(map(day, range(30)), labels.tolist())
    )
    scores_df = scoring.term_scores(make_df(spark, COUNT_SCHEMA, count_rows), labels_df)
    r_squared = (np.corrcoef(matrix, labels)[-1, :-1] ** 2).tolist()
    expected = [(f"t{t}", 28 * r2 / (1 - r2)) for t, r2 in enumerate(r_squared)]
    assert_rows(scores_df.select("term", "f_value"), expected)


def test_underdetermined_fit_returns_minimum_norm_slopes(spark):
    rows = [(day(0), 0, [0, 0, 3], 0, False), (day(1), 1, [1, 2, 3], 5, False)]
    train_df = make_df(spark, EXAMPLE_SCHEMA, rows)
    (model,) = linear.fit_shards(train_df, shards=1).collect()
    assert [model.intercept, *model.slopes] == pytest.approx([0, 1, 2, 0])
    assert model.slopes[2] == 0


@pytest.mark.parametrize("width", [0, 2])
def test_empty_shards_are_excluded_from_ensemble_average(spark, width):
    rows = [
        (day(i), i, [i] * width, label, i == 2) for i, label in enumerate([0, 5, 99])
    ]
    assert_rows(
        linear.forecast(make_df(spark, EXAMPLE_SCHEMA, rows)).select("prediction"),
        [(2.5,)],
    )


@pytest.mark.parametrize("n_rows", [7, 400])
def test_fit_from_merged_summaries_matches_full_shard_fit(spark, n_rows):
    samples = np.random.default_rng(2).integers(0, 30, (n_rows, 6)).tolist()
    rows = [(i % 2, day(i), [*x[1:], 2 * x[1], 4], x[0]) for i, x in enumerate(samples)]
    train_df = make_df(
        spark, "shard int, day date, features array<double>, label bigint", rows
    )
    expected_df = fit_groups(train_df, ["shard"]).drop("last_day")
    assert_rows(fit_large_shards(train_df.repartition(9)), expected_df)


def test_pooled_shards_stay_balanced_under_date_skew(spark):
    rows = [
        (area_id, day(offset))
        for area_id in range(1000)
        for offset in (0, 1 + area_id % 40)
    ]
    sharded_df = examples.assign_shards_within_area(
        make_df(spark, "area_id bigint, day date", rows)
    )
    sizes = dict(examples.shard_sizes(sharded_df).collect())
    assert sizes == pytest.approx(dict.fromkeys(range(4), 500), rel=0.15)


def test_accuracy_metrics(spark):
    predictions_df = make_predictions_df(spark, [10, 15, 40, 60], [20, 20, 40, 40])
    expected = [(4, 30.0, 10.0, 31.25, 1.25, 131.25**0.5, 1, 2, 4)]
    assert_rows(evaluation.accuracy_metrics(predictions_df), expected)


@pytest.mark.parametrize(
    "predicted",
    [[4, 6, 8, 12], [8, 8], np.random.default_rng(4).normal(8, 9, 50).tolist()],
)
def test_ratio_histogram_matches_numpy(spark, predicted):
    predictions_df = make_predictions_df(
        spark, [*predicted, 1], [8] * len(predicted) + [0]
    )
    bin_counts, bin_edges = (
        array.tolist() for array in np.histogram(np.array(predicted) / 8)
    )
    expected = zip(range(1, 11), bin_edges, bin_edges[1:], bin_counts)
    assert_rows(evaluation.ratio_histogram(predictions_df), expected)


def test_point_in_time_series_uses_next_available_day_as_label(spark):
    def make_timestamp(day_offset):
        return datetime.combine(day(day_offset), time(12))

    base_schema = "area_id long, report_date long, positive_increase long, received_at timestamp_ntz"
    arrivals = [(0, 10, 0), (1, 11, 9), (2, 12, 2), (3, 13, 3)]
    reports_df = make_df(
        spark,
        base_schema,
        [
            (1, to_compact_date(day(d)), n, make_timestamp(received))
            for d, n, received in arrivals
        ],
    )
    retraction = (
        1,
        to_compact_date(day(2)),
        None,
        make_timestamp(10),
        7,
        make_timestamp(10),
    )
    revisions_df = make_df(
        spark,
        f"{base_schema}, revision_id long, revised_at timestamp_ntz",
        [retraction],
    )
    snapshots_df = point_in_time_series(
        reports_df, revisions_df, [day(-7), day(0), day(7), day(14)]
    )
    expected = [(0, 0, 10, None), (7, 0, 10, 12), (7, 2, 12, 13), (7, 3, 13, None)]
    expected += [
        (14, 0, 10, 11),
        (14, 1, 11, None),
        (14, 2, None, 13),
        (14, 3, 13, None),
    ]
    assert_rows(
        snapshots_df.select("origin", "day", "value", "label"),
        [(day(origin), day(d), value, label) for origin, d, value, label in expected],
    )
