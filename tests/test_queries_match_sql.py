"""Check that every query expressible in SQL matches its DuckDB reference result."""

import pytest

from tests.support import assert_matches_sql
from wordtide.queries import (
    areas,
    areas_sql,
    diagnostics,
    diagnostics_sql,
    forecasts,
    forecasts_sql,
    quality,
    quality_sql,
    selection,
    selection_sql,
    terms,
    terms_sql,
)

SQL_BY_QUERY = {
    terms.vocabulary_from_text: terms_sql.TEXT_VOCABULARY,
    terms.vocabulary_from_counts: terms_sql.COUNT_VOCABULARY,
    terms.compare_vocabularies: terms_sql.BOTH_VOCABULARIES,
    terms.vocabulary_coverage: terms_sql.VOCABULARY_COVERAGE,
    terms.emerging_terms: terms_sql.WEEKLY_TRENDING_TERMS,
    terms.post_tokens: terms_sql.POST_TOKENS,
    terms.post_term_counts: terms_sql.POST_BAGS,
    terms.corpus_term_counts: terms_sql.CORPUS_FREQUENCIES,
    terms.unigram_term_totals: terms_sql.TERM_SUMMARIES,
    terms.daily_bags_from_text: terms_sql.DAILY_TEXT_BAGS,
    terms.daily_bags_from_unigrams: terms_sql.DAILY_UNIGRAM_BAGS,
    terms.merge_daily_bags: terms_sql.MERGED_BAGS,
    terms.daily_top_terms: terms_sql.DAILY_TOP_TERMS,
    quality.series_gap_audit: quality_sql.SERIES_GAPS,
    quality.row_status_audit: quality_sql.ROW_STATUSES,
    quality.day_coverage_audit: quality_sql.DAY_COVERAGE,
    quality.arrival_delay_audit: quality_sql.ARRIVAL_DELAYS,
    quality.term_account_concentration: quality_sql.ACCOUNT_CONCENTRATION,
    quality.point_in_time_counts: quality_sql.COUNTS_KNOWN_NEXT_DAY,
    quality.relabel_after_revisions: quality_sql.LABEL_CHANGES,
    selection.select_features: selection_sql.SELECTED_TERMS,
    selection.select_features_train_only: selection_sql.TERMS_SELECTED_ON_TRAINING_DAYS,
    selection.select_phrases: selection_sql.SELECTED_PHRASES,
    selection.term_f_scores: selection_sql.ALL_TERM_SCORES,
    selection.current_value_f_score: selection_sql.VALUE_SCORE,
    selection.selection_stability: selection_sql.MONTHLY_SELECTIONS,
    selection.term_lead_correlations: selection_sql.LEAD_CORRELATIONS,
    selection.source_agreement: selection_sql.SOURCE_AGREEMENT,
    forecasts.training_examples: forecasts_sql.TRAINING_EXAMPLES,
    forecasts.text_training_examples: forecasts_sql.TEXT_EXAMPLES,
    forecasts.forecast_ar1: forecasts_sql.BASELINE_FORECAST,
    diagnostics.split_summary: diagnostics_sql.SPLIT_SUMMARY,
    diagnostics.shard_sizes: diagnostics_sql.SHARD_SIZES,
    areas.area_next_day_labels: areas_sql.NEXT_DAY_LABELS,
    areas.area_split_summary: areas_sql.SPLIT_SUMMARY,
    areas.current_value_f_scores: areas_sql.VALUE_SCORES,
    areas.area_ar1_fit: areas_sql.BASELINE_LINES,
    areas.area_ar1_forecast: areas_sql.BASELINE_FORECASTS,
    areas.area_forecast_accuracy: areas_sql.BASELINE_ACCURACY,
    areas.area_ratio_histogram: areas_sql.RATIO_HISTOGRAMS,
    areas.area_lag_diagnostic: areas_sql.LAG_DIAGNOSTICS,
    areas.area_forecast_trend: areas_sql.FORECAST_TRENDS,
    areas.area_walk_forward_ar1: areas_sql.WALK_FORWARD,
    areas.area_weekday_errors: areas_sql.WEEKDAY_ERRORS,
    areas.area_revision_impact: areas_sql.FIRST_AND_REVISED_LINES,
    areas.area_as_of_backtest: areas_sql.WEEKLY_POINT_IN_TIME_FORECASTS,
    areas.area_recursive_forecast: areas_sql.RECURSIVE_FORECASTS,
    areas.area_term_selection: areas_sql.SELECTED_TERMS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)
