"""Tests for ingestion and merge jobs. All posts, words and malformed fields are synthetic."""

from datetime import datetime
from itertools import permutations

import pytest
from pyspark.errors import PySparkException

from tests.support import Stopped, assert_rows, day, make_df, write_csv
from wordtide.operators.counts import listed_unigram_counts
from wordtide.plans import ingest, updates
from wordtide.plans.vocabulary import build_count_vocabulary
from wordtide.sources import layouts
from wordtide.sources.readers import read_input
from wordtide.sources.tables import read_reports

UNIGRAM_HEADER = ["word1", "n", "date"]


def write_unigram_input(base_dir, file_name, *rows):
    write_csv(base_dir / "in" / file_name, UNIGRAM_HEADER, rows)
    return {"unigrams": f"{base_dir}/in/*.csv", "output": f"{base_dir}/out"}


def test_ingest_posts_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    rows = [(1, "2020-03-01 10:00:00", 'two\nlines, "quoted"')] * 2
    rows += [
        (2, "2020-03-02", ""),
        (3, "", "undated"),
        (4, "2020-06-31 10:00:00", "misdated"),
    ]
    posts_path = write_csv(tmp_path / "posts.csv", ["post_id", "date", "text"], rows)
    for _ in range(2):
        ingested_df = ingest.ingest_posts(spark, posts=posts_path, output=str(tmp_path))

    skipped_df = read_reports(spark, str(tmp_path))["skipped_posts"]
    assert_rows(skipped_df, [("no_text", 1), ("no_date", 1), ("bad_date", 1)])
    valid_df = spark.read.parquet(f"{tmp_path}/posts/status=ok")
    assert_rows(
        valid_df.select("post_id", "day", "text"), [(1, day(0), rows[0][2])] * 2
    )
    assert_rows(
        ingested_df.where("status != 'ok'").select(
            "post_id", "post_date", "day", "status"
        ),
        [
            (2, "2020-03-02", day(1), "no_text"),
            (3, None, None, "no_date"),
            (4, "2020-06-31 10:00:00", None, "bad_date"),
        ],
    )


def test_quarantine_preserves_raw_values_that_fail_to_cast(spark, tmp_path):
    rows = [("1", "2020-03-01", "in place"), ("2020-03-01", "shifted by one field", "")]
    rows.append(("p3", "2020-03-01", "under a malformed id"))
    posts_path = write_csv(tmp_path / "posts.csv", ["post_id", "date", "text"], rows)
    ingested_df = ingest.ingest_posts(spark, posts=posts_path, output=str(tmp_path))
    expected = [
        ("ok", 1, None),
        ("no_text", None, "2020-03-01"),
        ("bad_field", None, "p3"),
    ]
    assert_rows(ingested_df.select("status", "post_id", "raw_post_id"), expected)


def test_ingest_does_not_overwrite_its_input(spark, tmp_path):
    raw_path = tmp_path / "posts" / "march.csv"
    write_csv(raw_path, ["date", "text"], [("2020-03-01", "the only copy")])
    with pytest.raises(FileExistsError, match="march.csv"):
        ingest.ingest_posts(spark, posts=str(raw_path.parent), output=str(tmp_path))
    assert raw_path.exists()


def test_ingest_unigrams_reports_counts_by_file_and_status(spark, tmp_path):
    write_unigram_input(
        tmp_path, "a.csv", ("NA", 3, day(0)), ("NA", "04", day(2)), ("x", "3.0", day(0))
    )
    write_unigram_input(tmp_path, "ignored.txt", ("x", 1, day(0)))
    job_args = write_unigram_input(tmp_path, "b.csv", ("", 1, day(0)), ("x", 1, "soon"))
    for _ in range(2):
        summary_df = ingest.ingest_unigrams(spark, **job_args)

    assert_rows(
        summary_df,
        [
            ("a.csv", "ok", 2, 7, 1, day(0), day(2)),
            ("a.csv", "bad_count", 1, None, None, None, None),
            ("b.csv", "missing_field", 1, None, None, None, None),
            ("b.csv", "bad_date", 1, None, None, None, None),
        ],
    )
    quarantined_df = spark.read.parquet(
        f"{job_args['output']}/unigrams/status=bad_count"
    )
    assert_rows(
        quarantined_df.select("file_name", "term", "raw_n", "raw_date"),
        [("a.csv", "x", "3.0", "2020-03-01")],
    )


def test_strict_ingest_fails_before_modifying_table(spark, tmp_path):
    job_args = write_unigram_input(tmp_path, "a.csv", ("x", 3, day(0)))
    ingest.ingest_unigrams(spark, **job_args, strict=True)
    write_unigram_input(tmp_path, "b.csv", ("y", "NA", day(0)))
    with pytest.raises(ingest.BadCountError, match="b.csv counts 'y' as 'NA'"):
        ingest.ingest_unigrams(spark, **job_args, strict=True)
    assert spark.read.parquet(f"{job_args['output']}/unigrams").count() == 1


def test_case_reports_are_numbered_by_date(spark, tmp_path):
    rows = [(-2, 20200305, 7), ("", 20200302, 7), ("", 20200302, 7), (0, 20200301, 8)]
    cases_path = write_csv(
        tmp_path / "cases.csv", ["positiveIncrease", "date", "area_id"], rows
    )
    ingested_df = ingest.ingest_cases(spark, cases=cases_path, output=str(tmp_path))
    assert_rows(
        ingested_df, [(7, day(1), None, 0), (7, day(4), -2, 1), (8, day(0), 0, 0)]
    )


def test_each_file_is_merged_once(spark, tmp_path):
    job_args = write_unigram_input(
        tmp_path, "a b.csv", ("x", 1, day(0)), ("x", 2, day(0)), ("x", "NA", day(0))
    )
    assert_rows(updates.merge_unigram_files(spark, **job_args), [("bad_count", 1)])
    assert_rows(updates.merge_unigram_files(spark, **job_args), [])
    write_unigram_input(tmp_path, "late.csv", ("x", 10, day(0)), ("y", 5, day(1)))
    updates.merge_unigram_files(spark, **job_args)
    merged_df = updates.daily_counts(spark, job_args["output"])
    assert_rows(merged_df, [(day(0), "x", 13, 2), (day(1), "y", 5, 1)])


def test_part_file_directory_in_landing_zone_is_merged_as_one_file(spark, tmp_path):
    for name in ("x.csv", "big.csv/part-0.csv", "big.csv/part-1.csv"):
        job_args = write_unigram_input(tmp_path, name, ("x", 1, day(0))) | {
            "unigrams": f"{tmp_path}/in"
        }
    updates.merge_unigram_files(spark, **job_args)
    assert_rows(updates.daily_counts(spark, job_args["output"]), [(day(0), "x", 3, 2)])


@pytest.fixture
def uneven_files(tmp_path):
    """Write unigram files with differing schemas, invalid dates and missing fields."""
    collector_rows = [
        ("ok", 1, day(0), "east"),
        ("misdated", 2, "soon", "east"),
        ("nocoll", 9, day(0), ""),
    ]
    collector_rows += [
        ("ok", 50, day(0), ""),
        ("bad", "NA", day(0), "east"),
        ("", 1, "", "east"),
    ]
    write_csv(
        tmp_path / "in" / "collected.csv",
        [*UNIGRAM_HEADER, "collector"],
        collector_rows,
        "\r\n",
    )
    write_csv(tmp_path / "in" / "narrow.csv", UNIGRAM_HEADER, [("narrow", 3, day(0))])
    write_csv(
        tmp_path / "in" / "more" / "fed.csv",
        ["feed", *UNIGRAM_HEADER],
        [("", "unfed", 7, day(0))],
    )
    return f"{tmp_path}/in"


def test_raw_ingested_and_merged_counts_produce_same_vocabulary(
    spark, tmp_path, uneven_files
):
    ingest.ingest_unigrams(spark, unigrams=uneven_files, output=str(tmp_path))
    updates.merge_unigram_files(spark, unigrams=uneven_files, output=str(tmp_path))
    for source in (uneven_files, f"{tmp_path}/unigrams", f"{tmp_path}/daily_counts"):
        vocabulary_df = build_count_vocabulary(
            spark, unigrams=source, output=f"{tmp_path}/list"
        )
        assert_rows(vocabulary_df, [(1, "narrow", 3), (2, "misdated", 2), (3, "ok", 1)])


def test_null_audit_uses_per_file_schema(spark, tmp_path, uneven_files):
    expected = [("narrow.csv", name, 1, 1, 0, 0) for name in UNIGRAM_HEADER]
    expected += [("fed.csv", name, 1, 0, 0, 0) for name in UNIGRAM_HEADER]
    expected += [("fed.csv", "feed", 1, 0, 1, 1)]
    null_counts = {"word1": (1, 0), "n": (0, 0), "date": (1, 0), "collector": (2, 2)}
    expected += [
        ("collected.csv", name, 6, 3, *counts) for name, counts in null_counts.items()
    ]
    assert_rows(
        ingest.audit_null_fields(spark, unigrams=uneven_files, output=str(tmp_path)),
        expected,
    )


@pytest.mark.parametrize(("revision_id", "figure"), [(6, "1,204"), ("r6", 1204)])
def test_malformed_revision_fails_and_preserves_stored_value(
    spark, tmp_path, revision_id, figure
):
    cases_path = write_csv(
        tmp_path / "cases.csv", ["area_id", "date", "value"], [(1, 20200301, 5)]
    )
    updates.merge_case_reports(spark, cases=cases_path, output=str(tmp_path))
    header = ["revision_id", "area_id", "date", "value", "revised_at"]
    revisions_path = write_csv(
        tmp_path / "fix.csv", header, [(revision_id, 1, 20200301, figure, day(9))]
    )
    with pytest.raises(PySparkException, match="fix.csv: .* is '(1,204|r6)'"):
        updates.merge_case_revisions(
            spark, revisions=revisions_path, output=str(tmp_path)
        )
    assert_rows(
        read_input(spark, f"{tmp_path}/case_series", layouts.AREA_CASES),
        [(1, 20200301, 5)],
    )


def test_merged_counts_over_nine_digits_are_valid_input(spark, tmp_path):
    job_args = write_unigram_input(
        tmp_path, "a.csv", *[("flood", 999_999_999, day(0))] * 3
    )
    updates.merge_unigram_files(spark, **job_args)
    merged_df = read_input(
        spark, f"{job_args['output']}/daily_counts", layouts.UNIGRAMS
    )
    assert_rows(
        listed_unigram_counts(merged_df, ["flood"]), [(day(0), "flood", 2_999_999_997)]
    )


def test_interrupted_merge_is_applied_exactly_once_on_retry(
    spark, tmp_path, stop_before
):
    job_args = write_unigram_input(tmp_path, "a.csv", ("x", 1, day(0)))
    updates.merge_unigram_files(spark, **job_args)
    write_unigram_input(tmp_path, "b.csv", ("x", 10, day(0)))
    stop_before("1.json")
    with pytest.raises(Stopped):
        updates.merge_unigram_files(spark, **job_args)
    write_unigram_input(tmp_path, "c.csv", ("x", 100, day(0)))
    updates.merge_unigram_files(spark, **job_args)
    assert_rows(
        updates.daily_counts(spark, job_args["output"]), [(day(0), "x", 111, 3)]
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_keeps_latest_revision_regardless_of_arrival_order(
    spark, tmp_path, order
):
    early = datetime(2020, 4, 1)
    late = datetime(2020, 4, 2)
    reports = [
        (1, 20200301, 5, early),
        (1, 20200302, 6, early),
        (1, 20200303, 7, early),
    ]
    newer_revisions = [
        (1, 1, 20200301, None, late, late),
        (9, 1, 20200302, 66, late, early),
    ]
    older_revisions = [
        (5, 1, 20200301, 55, late, early),
        (8, 1, 20200302, 0, late, early),
    ]
    older_revisions += [(2, 2, 20200501, 1, late, early)]

    def merge_revisions(rows):
        revisions_df = make_df(spark, layouts.CASE_REVISIONS.schema, rows)
        return updates.merge_case_revisions(
            spark, revisions=revisions_df, output=str(tmp_path)
        )

    def merge_reports(rows):
        cases_df = make_df(spark, layouts.AREA_CASES.schema, rows)
        return updates.merge_case_reports(spark, cases=cases_df, output=str(tmp_path))

    batches = [
        (merge_reports, reports),
        (merge_revisions, newer_revisions),
        (merge_revisions, older_revisions),
    ]
    for batch_idx in (*order, order[0]):
        merge, rows = batches[batch_idx]
        merged_df = merge(rows)
    assert_rows(
        merged_df.select("area_id", "day", "value", "revision_id", "action"),
        [
            (1, day(0), None, 1, "updated"),
            (1, day(1), 66, 9, "updated"),
            (1, day(2), 7, None, "kept"),
            (2, day(61), 1, 2, "inserted"),
        ],
    )
    assert_rows(
        read_input(spark, f"{tmp_path}/case_series", layouts.AREA_CASES),
        [(1, 20200301, None), (1, 20200302, 66), (1, 20200303, 7), (2, 20200501, 1)],
    )
