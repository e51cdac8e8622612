"""Check that streaming results match batch results.

Covers varying micro-batch boundaries, late data and restarts. All input is synthetic.
"""

import random
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force as brute
from tests.support import assert_rows, to_compact_date, day, make_df, write_csv
from wordtide.models.baseline import LINE_SCHEMA
from wordtide.plans.serving import train_ensemble
from wordtide.queries.study import START_DATE
from wordtide.sources.dataset import Dataset
from wordtide.sources.dated_table import DatedTable
from wordtide.sources.tables import publish_version, read_published
from wordtide.streaming import reports, terms
from wordtide.streaming.batches import SettingsChangedError

HEADERS = {
    "posts": ["area_id", "date", "text"],
    "unigrams": ["word1", "n", "date"],
    "cases": ["area_id", "date", "positiveIncrease"],
}


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that adds a CSV file to a source's landing folder and returns its glob."""

    def write_landing_file(source_name, *rows):
        file_index = len(list(tmp_path.glob(f"{source_name}/*")))
        write_csv(
            tmp_path / source_name / f"{file_index}.csv", HEADERS[source_name], rows
        )
        return f"{tmp_path}/{source_name}/*.csv"

    return write_landing_file


def make_case_report(area_id, day_offset, value):
    return area_id, to_compact_date(day(day_offset)), value


def test_term_counts_resume_after_failure(spark, deliver, output, stop_before):
    deliver("posts", (1, day(0), "Masks, the masks"), (1, day(40), "masks"))
    deliver("posts", (1, day(0), "late masks"), (1, "never", "masks"))
    job_kwargs = {"posts": deliver("posts"), "output": output, "files_per_batch": 1}
    stop_before("1.json")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        terms.follow_term_counts(spark, **job_kwargs).awaitTermination()
    terms.follow_term_counts(spark, **job_kwargs).awaitTermination()
    expected = [(day(0), "masks", 3), (day(0), "late", 1), (day(40), "masks", 1)]
    assert_rows(terms.get_term_counts_table(spark, output).read(), expected)


def test_new_vocabulary_term_includes_counts_from_earlier_batches(
    spark, deliver, output, stop_before
):
    def ingest_unigrams(*rows):
        glob = deliver("unigrams", *rows)
        terms.follow_vocabulary(
            spark, unigrams=glob, output=output, size=2
        ).awaitTermination()

    def read_vocabulary():
        return read_published(spark, output, "rank int, term string, n bigint")

    ingest_unigrams(("a", 9, "any"), ("b", 5, "any"), ("c", 4, "any"), ("c", 50, ""))
    stop_before("_PUBLISHED")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_unigrams(("c", 2, "any"))
    assert_rows(read_vocabulary(), [(1, "a", 9), (2, "b", 5)])
    ingest_unigrams(("d", 1, "any"))
    assert_rows(read_vocabulary(), [(1, "a", 9), (2, "c", 6)])


def test_stream_rejects_settings_incompatible_with_its_state(spark, deliver, output):
    job_kwargs = {
        "unigrams": deliver("unigrams", ("a", 9, "any"), ("b", 5, "any")),
        "output": output,
    }
    stream = terms.follow_vocabulary(spark, **job_kwargs, size=1, state_partitions=3)
    stream.awaitTermination()
    assert stream.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    with pytest.raises(SettingsChangedError, match="different size"):
        terms.follow_vocabulary(spark, **job_kwargs, size=2)


def test_parquet_files_may_lack_optional_columns(spark, tmp_path, output):
    unigrams_df = make_df(
        spark, "date string, word1 string, n string", [("any", "a", "9")]
    )
    unigrams_df.write.parquet(f"{tmp_path}/landing")
    terms.follow_vocabulary(
        spark, unigrams=f"{tmp_path}/landing", output=output
    ).awaitTermination()
    assert_rows(read_published(spark, output, "term string, n bigint"), [("a", 9)])


def test_mismatched_csv_header_fails_batch(spark, tmp_path, deliver, output):
    glob = deliver("unigrams", ("a", 9, "any"))
    write_csv(
        tmp_path / "unigrams" / "swapped.csv", ["n", "word1", "date"], [(1, 2, "any")]
    )
    with pytest.raises(StreamingQueryException, match="header"):
        terms.follow_vocabulary(spark, unigrams=glob, output=output).awaitTermination()


@pytest.mark.parametrize("period", ["day", "month"])
def test_late_reports_replace_and_remove_labels(spark, deliver, output, period):
    def ingest_and_read_labels(*rows):
        glob = deliver("cases", *rows)
        reports.follow_labels(
            spark, cases=glob, output=output, period=period
        ).awaitTermination()
        return reports.get_labels_table(spark, output).read()

    initial_df = ingest_and_read_labels(
        make_case_report(1, 5, 10),
        make_case_report(1, 100, 40),
        make_case_report(2, 99, 7),
        make_case_report(2, 99, 7),
    )
    assert_rows(initial_df, [(1, day(5), 10, 40, day(100))])

    backfilled_df = ingest_and_read_labels(
        make_case_report(1, 70, 30), make_case_report(1, 100, 40)
    )
    assert_rows(
        backfilled_df, [(1, day(5), 10, 30, day(70)), (1, day(70), 30, 40, day(100))]
    )

    after_retraction_df = ingest_and_read_labels(
        make_case_report(1, 40, None), make_case_report(2, 45, 6)
    )
    assert_rows(
        after_retraction_df,
        [(1, day(70), 30, 40, day(100)), (2, day(45), 6, 7, day(99))],
    )


def test_report_after_long_gap_does_not_rewrite_intermediate_partitions(
    spark, deliver, output
):
    def ingest_and_list_files(*rows):
        glob = deliver("cases", *rows)
        reports.follow_labels(spark, cases=glob, output=output).awaitTermination()
        return set(reports.get_labels_table(spark, output).read().inputFiles())

    files_before = ingest_and_list_files(
        make_case_report(1, 0, 5),
        *[make_case_report(2, day_offset, 7) for day_offset in (1, 2, 3)],
    )
    files_after = ingest_and_list_files(make_case_report(1, 9, 6))
    (added_file,) = files_after - files_before
    assert files_before < files_after and f"day={day(0)}" in added_file


def test_on_time_batch_partition_reads_do_not_grow_with_history(
    spark, deliver, output, monkeypatch
):
    partition_counts = []
    read_matching = DatedTable.read_matching

    def spy_read_matching(table, keys):
        matched_df = read_matching(table, keys)
        partition_counts.append(
            len({file.split("/")[-2] for file in matched_df.inputFiles()})
        )
        return matched_df

    def ingest_and_count_partitions(day_offsets, *late_reports):
        glob = deliver(
            "cases",
            *[
                make_case_report(area_id, n, n)
                for area_id in (1, 2)
                for n in day_offsets
            ],
            *late_reports,
        )
        reports.follow_labels(spark, cases=glob, output=output).awaitTermination()
        return partition_counts[-1]

    monkeypatch.setattr(DatedTable, "read_matching", spy_read_matching)
    ingest_and_count_partitions(range(10), make_case_report(3, 0, 5))
    partitions_read_on_day_10 = ingest_and_count_partitions([10])
    ingest_and_count_partitions(range(11, 200), make_case_report(3, 199, 9))
    assert ingest_and_count_partitions([200]) == partitions_read_on_day_10 == 1

    assert ingest_and_count_partitions([], make_case_report(3, 100, 7)) == 3
    expected = [(3, day(0), 5, 7, day(100)), (3, day(100), 7, 9, day(199))]
    assert_rows(
        reports.get_labels_table(spark, output).read().where("area_id = 3"), expected
    )


@pytest.mark.parametrize("table", ["calendar", "labels"])
def test_labels_resume_after_failure_between_table_commits(
    spark, deliver, output, stop_before, table
):
    for day_offset in (0, 4, 2):
        job_kwargs = {
            "cases": deliver("cases", make_case_report(1, day_offset, day_offset)),
            "output": output,
        }
        if day_offset == 4:
            stop_before(f"{table}/_commits/000000000001.json")
            with pytest.raises(StreamingQueryException, match="Stopped"):
                reports.follow_labels(spark, **job_kwargs).awaitTermination()
        else:
            reports.follow_labels(spark, **job_kwargs).awaitTermination()
    expected = [(1, day(0), 0, 2, day(2)), (1, day(2), 2, 4, day(4))]
    assert_rows(reports.get_labels_table(spark, output).read(), expected)


def test_labels_are_correct_after_each_batch_of_out_of_order_reports(
    spark, deliver, output
):
    rng = random.Random(4)
    keys = rng.sample(
        [(area_id, day_offset) for area_id in range(8) for day_offset in range(14)], 30
    )
    values = {key: rng.choice([None, 0, -1, 5, 8, 13]) for key in keys}
    for end in range(6, 31, 6):
        batch_keys = [*keys[end - 6 : end], rng.choice(keys[:end])]
        glob = deliver(
            "cases", *[make_case_report(*key, values[key]) for key in batch_keys]
        )
        reports.follow_labels(spark, cases=glob, output=output).awaitTermination()
        expected = [
            (
                current_key[0],
                day(current_key[1]),
                values[current_key],
                values[next_key],
                day(next_key[1]),
            )
            for current_key, next_key in pairwise(sorted(keys[:end]))
            if current_key[0] == next_key[0]
            and None not in (values[current_key], values[next_key])
        ]
        assert_rows(reports.get_labels_table(spark, output).read(), expected)


def test_late_report_updates_error_metrics(spark, tmp_path, deliver, output):
    model_rows = [(1, day(10), 1.0, 0.0), (2, day(10), 0.0, 5.0)]
    models_path = f"{tmp_path}/models"
    publish_version(make_df(spark, LINE_SCHEMA, model_rows), models_path)

    def ingest_and_read_errors(*rows):
        job_kwargs = {
            "cases": deliver("cases", *rows),
            "models": models_path,
            "output": output,
        }
        reports.follow_baseline_errors(spark, **job_kwargs).awaitTermination()
        return reports.get_errors_table(spark, output).read()

    assert_rows(
        ingest_and_read_errors(
            make_case_report(1, 9, 1),
            make_case_report(1, 10, 8),
            make_case_report(3, 10, 1),
        ),
        [],
    )
    both_areas_df = ingest_and_read_errors(
        make_case_report(1, 13, 9),
        make_case_report(2, 10, 0),
        make_case_report(2, 13, -2),
        make_case_report(3, 11, 1),
    )
    assert_rows(both_areas_df, [(day(10), 2, 3.0, 5.0)])
    corrected_df = ingest_and_read_errors(
        make_case_report(1, 11, 8), make_case_report(2, 12, None)
    )
    assert_rows(corrected_df, [(day(10), 1, 0.0, 0.0), (day(11), 1, -1.0, 1.0)])


def test_examples_are_emitted_once_both_join_sides_arrive(
    spark, deliver, output, stop_before
):
    feature_terms_df = make_df(
        spark, "term string, term_pos bigint", [("fever", 2), ("mask", 1)]
    )

    def ingest_and_read_examples(posts=(), cases=()):
        globs = {"posts": deliver("posts", *posts), "cases": deliver("cases", *cases)}
        stream = reports.follow_area_examples(
            spark, **globs, terms=feature_terms_df, output=output
        )
        stream.awaitTermination()
        return reports.get_examples_table(spark, output).read()

    posts = [(1, day(0), "fever mask fever"), (None, day(50), "mask")]
    assert_rows(
        ingest_and_read_examples(
            posts, [make_case_report(2, 50, 3), make_case_report(2, 51, 4)]
        ),
        [],
    )

    stop_before("linked_reports/_commits/000000000001.json")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_and_read_examples(
            [(2, day(50), "!")], [make_case_report(1, 0, 5), make_case_report(1, 90, 6)]
        )

    expected = [(1, day(0), 2, [2, 2], 5, 6), (2, day(50), 1, [0, 0], 3, 4)]
    assert_rows(ingest_and_read_examples([(1, day(0), "mask")]), expected)


def test_examples_read_batch_once_and_prune_unmatched_partitions(
    spark, deliver, output, monkeypatch
):
    feature_terms_df = make_df(spark, "term string, term_pos bigint", [("mask", 1)])
    partitions_read = set()
    read_matching = DatedTable.read_matching

    def spy_read_matching(table, keys):
        matched_df = read_matching(table, keys)
        partitions_read.update(file.split("/")[-2] for file in matched_df.inputFiles())
        return matched_df

    monkeypatch.setattr(DatedTable, "read_matching", spy_read_matching)
    posts = [(1, day(0), "mask")] * 2 + [(1, day(0), "!"), (1, day(9), "mask")]
    posts += [(1, day(0), None), (None, day(0), "mask"), (1, "never", "mask")]
    cases = [make_case_report(1, 0, 5)] * 2 + [
        make_case_report(1, 1, 6),
        make_case_report(1, 2, None),
        make_case_report(None, 0, 7),
    ]
    globs = {"posts": deliver("posts", *posts), "cases": deliver("cases", *cases)}
    n_cached_rdds_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    stream = reports.follow_area_examples(
        spark, **globs, terms=feature_terms_df, output=output
    )
    stream.awaitTermination()

    assert_rows(
        reports.get_examples_table(spark, output).read(), [(1, day(0), 3, [2], 5, 6)]
    )
    n_input_rows = sum(progress.numInputRows for progress in stream.recentProgress)
    assert (n_input_rows, partitions_read) == (
        len(posts) + len(cases),
        {f"day={day(0)}"},
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached_rdds_before


def test_final_streaming_forecasts_match_batch_forecasts(
    spark, tmp_path, odd_folder, output
):
    dataset = Dataset(spark, odd_folder)
    models_path = f"{tmp_path}/models"
    train_ensemble(
        spark,
        unigrams=dataset.unigrams,
        cases=dataset.daily_cases,
        terms=dataset.feature_terms,
        output=models_path,
        start=START_DATE,
        train_fraction=0.8,
    )
    dataset.unigrams.repartition(3).write.parquet(f"{tmp_path}/landing")
    stream = terms.follow_forecasts(
        spark,
        unigrams=f"{tmp_path}/landing/*.parquet",
        cases=dataset.path("daily_cases"),
        models=models_path,
        output=output,
        labelled_only=True,
        files_per_batch=1,
    )
    stream.awaitTermination()

    assert stream.lastProgress.batchId == 2
    train, test = brute.build_count_examples(odd_folder).split()
    feature_term_totals = test.features[:, :-1].sum(axis=1).astype(int)
    expected = brute.columns_to_rows(
        test.days, test.values, feature_term_totals, brute.predictions(train, test)
    )
    assert_rows(terms.get_live_forecasts_table(spark, output).read(), expected)


def test_late_case_report_triggers_forecast_without_new_unigrams(
    spark, tmp_path, deliver, output
):
    def write_cases(n_days):
        rows = [(to_compact_date(day(day_offset)), 10) for day_offset in range(n_days)]
        return write_csv(tmp_path / "cases.csv", ["date", "positiveIncrease"], rows)

    def run_and_read_forecasts():
        terms.follow_forecasts(
            spark, **inputs, models=models_path, output=output
        ).awaitTermination()
        return terms.get_live_forecasts_table(spark, output).read()

    unigrams_glob = deliver(
        "unigrams", *[("fever", 6, day(day_offset)) for day_offset in (0, 1, 3)]
    )
    inputs = {"unigrams": unigrams_glob, "cases": write_cases(3)}
    models_path = f"{tmp_path}/models"
    feature_terms_df = make_df(spark, "term string, term_pos bigint", [("fever", 1)])
    train_ensemble(spark, **inputs, terms=feature_terms_df, output=models_path)
    assert_rows(run_and_read_forecasts(), [])
    write_cases(4)
    assert_rows(run_and_read_forecasts(), [(day(3), 10, 6, 10.0)])


def test_batch_splits_large_partition_into_multiple_files(spark, deliver, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    posts_glob = deliver("posts", *[(1, day(0), f"word{i}") for i in range(20_000)])
    terms.follow_term_counts(
        session, posts=posts_glob, output=output
    ).awaitTermination()
    assert len(terms.get_term_counts_table(spark, output).read().inputFiles()) > 1
