"""Check that queries handle empty tables and insufficient training data."""

from datetime import datetime

import pytest

from tests.odd_dataset import write_tables
from wordtide.queries import areas, experiments, forecasts, selection
from wordtide.queries.catalog import all_queries, get_module_queries


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def one_example_folder(tmp_path_factory):
    """Write synthetic tables with one labelled day, which every split assigns to the test set."""
    now = datetime(2020, 9, 3)
    return write_tables(
        tmp_path_factory.mktemp("one"),
        posts=[(1, "someone", "1", 1, "2020-09-01", "fever " * 6, now)],
        unigrams=[("fever", "6", "2020-09-01", "east", "words.csv", now)],
        daily_cases=[(20200902, 8), (20200901, 7)],
        area_cases=[(1, 20200902, 8, now), (1, 20200901, 7, now)],
        candidate_terms=[("fever", 1)],
        feature_terms=[("fever", 1)],
    )


@pytest.mark.parametrize("query", all_queries().values(), ids=all_queries())
def test_query_handles_empty_tables(spark, empty_folder, query):
    expected = [(1, None, 0.0)] if query is experiments.forest_term_importance else []
    assert [tuple(row) for row in query(spark, empty_folder).collect()] == expected


@pytest.mark.parametrize(
    "query",
    [
        selection.select_features,
        selection.select_phrases,
        selection.term_chance_test,
        selection.redundant_terms,
        selection.forward_term_selection,
        selection.lasso_term_weights,
        forecasts.forecast_ar1,
        forecasts.forecast_from_text,
        forecasts.forecast_text_forest,
        forecasts.compare_models,
        areas.area_ar1_forecast,
        areas.area_text_forecast,
        areas.pooled_area_linear,
        *[
            q
            for q in get_module_queries(experiments)
            if q is not experiments.forest_term_importance
        ],
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_no_rows_without_training_data(spark, one_example_folder, query):
    assert query(spark, one_example_folder).collect() == []
