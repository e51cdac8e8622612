"""Tree ensembles have no exact reference result, so these tests check held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.support import assert_rows, day, make_df
from wordtide.models import trees
from wordtide.plans.areas import forecast_pooled_forest, forecast_pooled_linear
from wordtide.queries import areas, experiments, forecasts
from wordtide.queries.study import POSTS_CUTOFF
from wordtide.sources.dataset import Dataset
from wordtide.sources.tables import read_reports

EXAMPLE_SCHEMA = (
    "day date, step int, features array<double>, label bigint, is_test boolean"
)


@pytest.fixture(scope="module")
def split(sample_folder):
    return brute.build_count_examples(sample_folder).split()


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic examples whose label depends only on the first feature; the last is constant."""
    counts = np.random.default_rng(5).integers(0, 50, (120, 3)).tolist()
    rows = [(day(i), i, [*x, 1], 100 + 3 * x[0], i >= 96) for i, x in enumerate(counts)]
    return make_df(spark, EXAMPLE_SCHEMA, rows)


def test_forest_beats_mean_baseline_within_training_range(spark, sample_folder, split):
    train, test = split
    result = forecasts.forecast_forest(spark, sample_folder).orderBy("day").toPandas()
    assert result.day.tolist() == test.days.tolist()
    assert set(result.n_train) == {len(train.days)}
    assert result.prediction.between(train.labels.min(), train.labels.max()).all()
    assert result.rmse[0] == pytest.approx(brute.rmse(result.prediction, test.labels))
    assert result.rmse[0] < brute.rmse(train.labels.mean(), test.labels)


def test_models_are_compared_on_same_test_set(spark, sample_folder, split):
    train, test = split
    result = {
        row.model: row
        for row in forecasts.compare_models(spark, sample_folder).collect()
    }
    for row in result.values():
        assert row[1:4] == pytest.approx(
            (len(test.days), test.labels.mean(), test.labels.std())
        )
    for model, predict in {
        "linear": brute.predictions,
        "ar1": brute.baseline_predictions,
    }.items():
        assert result[model].rmse == pytest.approx(
            brute.rmse(predict(train, test), test.labels)
        )
    assert result["forest"].rmse < brute.rmse(train.labels.mean(), test.labels)


def test_current_value_is_among_most_important_features(spark, sample_folder):
    result = (
        experiments.forest_term_importance(spark, sample_folder)
        .orderBy("pos")
        .collect()
    )
    assert [row.term for row in result] == [
        *brute.read_term_list(sample_folder, "feature_terms"),
        None,
    ]
    importances = [row.importance for row in result]
    assert min(importances) >= 0 and sum(importances) == pytest.approx(1)
    assert importances[-1] in sorted(importances)[-5:]


def test_forest_underpredicts_above_training_range(spark, sample_folder, split):
    train, test = split
    report = experiments.forest_extrapolation_report(spark, sample_folder).collect()
    assert sum(row.n_days for row in report) == len(test.days)
    (above,) = [row for row in report if row.band == "above"]
    assert (above.train_lo, above.train_hi) == (train.labels.min(), train.labels.max())
    assert above.label_mean == pytest.approx(
        test.labels[test.labels > above.train_hi].mean()
    )
    assert above.prediction_mean <= above.train_hi
    assert above.rmse >= above.label_mean - above.prediction_mean


def test_boosted_trees_beat_mean_baseline_on_train_and_test(
    spark, sample_folder, split
):
    result = (
        experiments.forecast_boosted_trees(spark, sample_folder)
        .orderBy("day")
        .toPandas()
    )
    for is_test, subset in enumerate(split):
        predicted = result.prediction[result.is_test == is_test]
        assert brute.rmse(predicted, subset.labels) < brute.rmse(
            split[0].labels.mean(), subset.labels
        )


def test_forest_invariants_hold_on_edge_case_data(spark, odd_folder):
    train, test = brute.build_count_examples(odd_folder).split()
    result = forecasts.forecast_forest(spark, odd_folder).orderBy("day").toPandas()
    assert result.day.tolist() == test.days.tolist()
    assert result.prediction.between(train.labels.min(), train.labels.max()).all()
    assert result.ratio.isna().tolist() == (test.labels == 0).tolist()
    importances = experiments.forest_term_importance(spark, odd_folder).select(
        "term", "importance"
    )
    assert {("steady", 0), ("never", 0)} <= set(importances.collect())


def test_pooled_forest_beats_mean_baseline(spark, folder):
    by_area = brute.area_examples(folder)
    train_labels = np.concatenate([train.labels for train, _ in by_area.values()])
    result = areas.pooled_area_forest(spark, folder).toPandas()
    expected_keys = [
        (area, test_day)
        for area, (_, test) in by_area.items()
        for test_day in test.days
    ]
    assert sorted(zip(result.area_id, result.day)) == sorted(expected_keys)
    assert result.prediction.between(train_labels.min(), train_labels.max()).all()
    assert brute.rmse(result.prediction, result.label) < brute.rmse(
        train_labels.mean(), result.label
    )


@pytest.mark.parametrize("job", [forecast_pooled_linear, forecast_pooled_forest])
def test_pooled_jobs_report_shard_sizes_and_test_rmse(spark, odd_folder, tmp_path, job):
    dataset = Dataset(spark, odd_folder)
    output = str(tmp_path)
    inputs = {
        "posts": dataset.posts,
        "cases": dataset.area_cases,
        "terms": dataset.feature_terms,
    }
    result = job(spark, **inputs, output=output, cutoff=POSTS_CUTOFF).toPandas()
    reports = read_reports(spark, output)
    shard_sizes = dict(reports["shards"].collect())
    assert set(shard_sizes) == {0, 1, 2, 3}
    assert sum(shard_sizes.values()) == sum(
        len(train.days) for train, _ in brute.area_examples(odd_folder).values()
    )
    assert reports["accuracy"].first().rmse == pytest.approx(
        brute.rmse(result.prediction, result.label)
    )


def test_text_forest_fits_training_set_within_label_range(spark, folder):
    terms = brute.read_term_list(folder, "feature_terms")[:50]
    examples = brute.build_examples(
        brute.post_term_counts(folder),
        brute.national_case_series(folder),
        terms,
        minimum=5,
    )
    train, _ = examples.split(POSTS_CUTOFF)
    result = forecasts.forecast_text_forest(spark, folder).orderBy("day").toPandas()
    assert brute.columns_to_rows(
        result.day, result.is_test, result.label
    ) == brute.columns_to_rows(
        examples.days, examples.days >= POSTS_CUTOFF, examples.labels
    )
    assert result.prediction.between(train.labels.min(), train.labels.max()).all()
    assert (
        brute.rmse(result.prediction[~result.is_test], train.labels)
        < train.labels.std()
    )


def test_large_shard_splits_are_exact_unless_limited_by_split_points(spark):
    rows = [(day(i), i, [float(i)], i, False) for i in range(400)]
    train_df = make_df(spark, EXAMPLE_SCHEMA, rows).withColumn("shard", F.lit(0))
    tree = trees.random_forest(1).setBootstrap(False)
    for split_points, n_leaves in [(None, 400), (3, 4)]:
        ensemble = trees.TreeEnsemble.fit(train_df, tree, split_points=split_points)
        assert (
            ensemble.predict(train_df).select("prediction").distinct().count()
            == n_leaves
        )


def test_forest_recovers_synthetic_signal(spark, planted):
    ensemble = trees.fit_shards(planted, trees.random_forest(10))
    importances = {
        row.term: row.importance for row in ensemble.importances(spark, "abc").collect()
    }
    assert importances["a"] > 0.9 and importances[None] == 0
    result = ensemble.predict(planted.where("is_test")).toPandas()
    assert brute.rmse(result.prediction, result.label) < 0.25 * result.label.std()


@pytest.mark.parametrize("learner", [trees.random_forest, trees.boosted_trees])
def test_seeded_fit_is_independent_of_partitioning_and_test_labels(planted, learner):
    def fit_and_predict(examples):
        ensemble = trees.fit_shards(examples, learner(3), shards=2, seed=7)
        return ensemble.predict(planted).select("day", "prediction")

    perturbed_df = planted.repartition(5).withColumn(
        "label", F.expr("if(is_test, 0, label)")
    )
    assert_rows(fit_and_predict(perturbed_df), fit_and_predict(planted), tolerance=0)


@pytest.mark.parametrize("learner", [trees.random_forest, trees.boosted_trees])
def test_single_day_shards_predict_their_training_label(spark, learner):
    rows = [
        (day(i), i, [float(i)], label, i == 2) for i, label in enumerate([0, 5, 99])
    ]
    examples = make_df(spark, EXAMPLE_SCHEMA, rows)
    ensemble = trees.fit_shards(examples, learner())
    assert ensemble.predict(examples.where("is_test")).first().prediction == 2.5
