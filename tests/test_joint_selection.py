"""Tests for multivariate feature selection against dense-matrix reference implementations."""

import numpy as np
import pytest

from tests import brute_force as brute
from tests.support import assert_rows, day, make_df
from wordtide.models import lasso
from wordtide.models.stepwise import forward_selection
from wordtide.operators.redundancy import find_most_correlated_terms
from wordtide.queries import selection
from wordtide.queries.study import START_DATE


def make_counts_df(spark, counts_by_term):
    rows = [
        (day(i), term, n)
        for term, counts in counts_by_term.items()
        for i, n in enumerate(counts)
    ]
    return make_df(spark, "day date, term string, n bigint", rows)


def make_days_df(spark, values, labels):
    rows = [(day(i), i, *pair) for i, pair in enumerate(zip(values, labels))]
    return make_df(spark, "day date, step int, value bigint, label bigint", rows)


def brute_force_most_correlated(counts_by_term):
    terms = sorted(term for term, counts in counts_by_term.items() if np.ptp(counts))
    corr_matrix = np.corrcoef([counts_by_term[term] for term in terms])
    np.fill_diagonal(corr_matrix, -2)
    best_idx = corr_matrix.round(9).argmax(axis=1)
    return [
        (term, terms[best_idx[i]], float(corr_matrix[i, best_idx[i]]))
        for i, term in enumerate(terms)
    ]


def squared_error(columns, labels):
    design = np.column_stack(columns)
    design = design / np.linalg.norm(design, axis=0)
    return float(np.sum((labels - design @ np.linalg.lstsq(design, labels)[0]) ** 2))


def test_most_correlated_terms_match_full_correlation_matrix(spark, folder):
    bags = [
        bag
        for bag_date, bag in brute.unigram_bags(folder).items()
        if bag_date >= START_DATE
    ]
    counts_by_term = {
        term: [bag[term] if bag[term] >= 5 else 0 for bag in bags]
        for term in brute.read_term_list(folder, "candidate_terms")
    }
    assert_rows(
        selection.redundant_terms(spark, folder),
        brute_force_most_correlated(counts_by_term),
    )


@pytest.mark.parametrize("terms_per_block", [1, 7, 100])
def test_most_correlated_terms_are_independent_of_block_size(spark, terms_per_block):
    rng = np.random.default_rng(3)
    counts_by_term = {f"t{i}": rng.integers(0, 3, 5).tolist() for i in range(25)} | {
        "flat": [4] * 5
    }
    correlated_df = find_most_correlated_terms(
        make_counts_df(spark, counts_by_term), terms_per_block
    )
    assert_rows(correlated_df, brute_force_most_correlated(counts_by_term), floor=1e-12)


def test_single_non_constant_term_yields_no_correlated_pairs(spark):
    assert find_most_correlated_terms(
        make_counts_df(spark, {"moves": [1, 2, 4], "flat": [3, 3, 3]})
    ).isEmpty()


def test_forward_selection_matches_refitting_every_candidate(spark, folder):
    train, _ = brute.build_candidate_examples(folder, minimum=5).split()
    terms = brute.read_term_list(folder, "candidate_terms")
    candidates = {
        term: counts for term, counts in zip(terms, train.features.T) if counts.any()
    }
    columns = [np.ones(len(train.days)), train.values]
    expected = []
    for step in range(1, 11):
        base_sse = squared_error(columns, train.labels)
        sse_by_term = {
            t: squared_error([*columns, x], train.labels) for t, x in candidates.items()
        }
        best_term = max(
            sse_by_term,
            key=lambda term: (round(1 - sse_by_term[term] / base_sse, 9), term),
        )
        columns.append(candidates[best_term])
        rmse = (sse_by_term[best_term] / len(train.days)) ** 0.5
        expected.append((step, best_term, 1 - sse_by_term[best_term] / base_sse, rmse))
    assert_rows(selection.forward_term_selection(spark, folder), expected)


def test_forward_selection_stops_at_perfect_fit(spark):
    signal = [1, 0, 4, 2, 7, 3]
    counts_by_term = {
        "a": signal,
        "b": [2 * n for n in signal],
        "noise": [5, 1, 1, 0, 2, 9],
    }
    days_df = make_days_df(spark, [8] * 6, [10 + 3 * n for n in signal])
    selected_df = forward_selection(
        make_counts_df(spark, counts_by_term), days_df, max_steps=10
    )
    assert_rows(selected_df, [(1, "b", 1.0, 0.0)])


def test_lasso_weights_satisfy_optimality_conditions(spark, folder):
    train, _ = brute.build_candidate_examples(folder, minimum=5).split()
    non_constant = np.ptp(train.features, axis=0) > 0
    terms = [
        t
        for t, varies in zip(
            brute.read_term_list(folder, "candidate_terms"), non_constant
        )
        if varies
    ]
    counts = train.features[:, non_constant]
    scaled_counts = (counts - counts.mean(axis=0)) / counts.std(axis=0)
    scaled_labels = (train.labels - train.labels.mean()) / train.labels.std()

    rows_by_term = {
        row.term: row for row in selection.lasso_term_weights(spark, folder).collect()
    }
    assert sorted(rows_by_term) == sorted(terms)
    weights = np.array([rows_by_term[term].weight for term in terms])
    gradients = (
        scaled_counts.T @ (scaled_labels - scaled_counts @ weights) / len(scaled_labels)
    )
    assert [rows_by_term[term].gradient for term in terms] == pytest.approx(
        gradients, abs=1e-10
    )
    assert weights.any()
    assert gradients[weights != 0] == pytest.approx(
        0.05 * np.sign(weights[weights != 0]), abs=1e-4
    )
    assert np.abs(gradients).max() < 0.05 + 1e-4


def test_lasso_returns_no_weights_for_constant_label(spark):
    days_df = make_days_df(spark, [1, 2, 3], [5, 5, 5])
    assert lasso.term_weights(
        make_counts_df(spark, {"a": [1, 0, 4]}), days_df, 0.05
    ).isEmpty()


def test_forward_selection_handles_long_time_series(spark):
    counts = [step % 7 for step in range(12_000)]
    days_df = make_days_df(spark, [1] * len(counts), [3 * n for n in counts])
    assert (
        forward_selection(make_counts_df(spark, {"a": counts}), days_df, 1).first().term
        == "a"
    )


def test_permutation_p_values_match_exhaustive_circular_shifts(spark, folder):
    terms = brute.read_term_list(folder, "candidate_terms")
    examples = brute.build_examples(
        brute.unigram_bags(folder), brute.national_case_series(folder), terms, minimum=5
    )
    non_constant = np.ptp(examples.features, axis=0) > 0
    counts = examples.features[:, non_constant]
    counts = (counts - counts.mean(axis=0)) / counts.std(axis=0)
    scaled_labels = (examples.labels - examples.labels.mean()) / examples.labels.std()
    shifted_labels = np.array(
        [np.roll(scaled_labels, -shift) for shift in range(len(scaled_labels))]
    )
    scores = (shifted_labels @ counts / len(scaled_labels)) ** 2
    thresholds = scores[0] - 1e-9
    p_values = (scores >= thresholds).mean(axis=0), (
        scores.max(axis=1, keepdims=True) >= thresholds
    ).mean(axis=0)
    scored_terms = np.array(terms, dtype=object)[non_constant]
    expected = brute.columns_to_rows(scored_terms, scores[0], *p_values)
    assert_rows(selection.term_chance_test(spark, folder), expected, floor=1e-9)
