"""Tests that samples and sketches match exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force as brute
from tests.support import assert_matches_sql, assert_rows, to_sorted_tuples, write_csv
from wordtide import defaults
from wordtide.operators.sampling import sample_rows
from wordtide.queries import areas, forecasts, selection, selection_sql
from wordtide.queries.study import POSTS_CUTOFF
from wordtide.sources.dataset import Dataset

POST_FIELDS = ("post_id", "user_name", "post_date", "text")


def is_within_binomial_bounds(sample_size: int, total: int, fraction: float) -> bool:
    return (
        abs(sample_size - fraction * total)
        <= 5 * math.sqrt(fraction * (1 - fraction) * total) + 5
    )


def test_sampling_supports_non_parquet_sources(spark, tmp_path):
    csv_df = spark.read.csv(write_csv(tmp_path / "rows.csv", [0], zip(range(1, 2000))))
    for df in (csv_df, spark.range(2000)):
        sample = to_sorted_tuples(sample_rows(df, 0.2))
        assert is_within_binomial_bounds(len(sample), 2000, 0.2)
        assert sample == to_sorted_tuples(sample_rows(df, 0.2))


@pytest.mark.parametrize("fraction", [0, -0.1, 1.5])
def test_sampling_rejects_invalid_fractions(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(spark.range(3), fraction)


def assert_frequency_bounds(
    estimates: dict, exact_counts: Counter, support: float, error: float
):
    total = exact_counts.total()
    assert {
        term for term, n in exact_counts.items() if n >= support * total
    } <= estimates.keys()
    for term, estimate in estimates.items():
        assert exact_counts[term] >= (support - error) * total
        assert 0 <= estimate - exact_counts[term] <= error * total


def test_ratio_quantiles_are_within_one_percent_rank_error(spark, folder):
    ratios_by_day = defaultdict(list)
    for row in (
        areas.area_ar1_forecast(spark, folder).where("ratio IS NOT NULL").collect()
    ):
        ratios_by_day[row.day].append(row.ratio)
    result = areas.approx_ratio_quantiles(spark, folder).collect()
    assert {row.day: row.n_areas for row in result} == {
        day: len(r) for day, r in ratios_by_day.items()
    }
    for row in result:
        sorted_ratios = sorted(ratios_by_day[row.day])
        for quantile, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            min_rank = max(1, math.floor((quantile - 0.01) * row.n_areas))
            max_rank = min(row.n_areas, math.ceil((quantile + 0.01) * row.n_areas) + 1)
            assert (
                sorted_ratios[min_rank - 1] - 1e-9
                <= estimate
                <= sorted_ratios[max_rank - 1] + 1e-9
            )


def write_sampled_dataset(
    spark, source_dir, table_name, fraction, seed, output_dir
) -> str:
    """Write a sample of one table, symlink the other tables and return the new dataset path."""
    sample_df = sample_rows(
        getattr(Dataset(spark, source_dir), table_name), fraction, seed
    )
    pq.write_table(sample_df.toArrow(), output_dir / f"{table_name}.parquet")
    for table_path in Path(source_dir).glob("*.parquet"):
        if table_path.stem != table_name:
            (output_dir / table_path.name).symlink_to(table_path)
    return str(output_dir)


def test_sampled_selection_matches_exact_result_on_unscaled_sample(
    spark, sample_folder, tmp_path
):
    sampled_dir = write_sampled_dataset(
        spark, sample_folder, "unigrams", defaults.UNIGRAM_SAMPLE_FRACTION, 3, tmp_path
    )
    ranking_df = selection.select_features_sampled(spark, sample_folder, seed=3)
    assert ranking_df.count() == 100
    assert_matches_sql(ranking_df, selection_sql.SELECTED_TERMS, sampled_dir)


def test_sampled_text_forecast_matches_exact_result_on_unscaled_sample(
    spark, sample_folder, tmp_path
):
    sampled_dir = write_sampled_dataset(
        spark, sample_folder, "posts", defaults.POST_SAMPLE_FRACTION, 3, tmp_path
    )
    terms = brute.read_term_list(sampled_dir, "feature_terms")[:50]
    examples = brute.build_examples(
        brute.post_term_counts(sampled_dir),
        brute.national_case_series(sampled_dir),
        terms,
        minimum=5,
    )
    train, test = examples.split(POSTS_CUTOFF)
    forecast_df = forecasts.forecast_from_text_sampled(spark, sample_folder, seed=3)
    assert_rows(
        forecast_df.select("day", "prediction"),
        brute.columns_to_rows(test.days, brute.predictions(train, test)),
    )
