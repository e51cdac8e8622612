"""Tests for the CSV, Parquet and term list readers. All posts and malformed files are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows, counting_tasks, make_df, write_csv
from wordtide.plans.stages import fingerprint
from wordtide.sources import files, layouts, term_lists
from wordtide.sources.csv_files import Header
from wordtide.sources.readers import read_input, read_stop_words
from wordtide.sources.tables import publish_version

EDGE_CASE_TEXTS = [
    "a\r\nb",
    "a\nb",
    "end\r\n",
    "\n",
    " padded ",
    '"',
    'say "hi"',
    "\\",
    '\\"',
    ",",
]
EDGE_CASE_TEXTS += ["NA", "null", "#tag", "\ttab\t", "a\x00b", "😷", "long " * 30_000]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_text_round_trips_exactly(spark, tmp_path, line_end):
    rows = [(str(i), text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    path = write_csv(
        tmp_path / "posts.csv", ["date", "text"], [*rows, ("", "")], line_end
    )
    assert_rows(read_input(spark, path, layouts.POSTS), [*rows, (None, None)])


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        ["date", "other", "positiveIncrease"],
        [(20200301, "x", "5.0")],
    )
    reversed_header = ["positive_increase", "report_date"]
    write_csv(tmp_path / "b [1].csv", reversed_header, [("", 20200302)], "\r\n")
    wide_header = ["﻿date", *[f"filler_{i}" for i in range(300)], "positiveIncrease"]
    write_csv(tmp_path / "c.csv", wide_header, [(20200303, *range(300), -7)])
    (tmp_path / "empty.csv").touch()
    (tmp_path / "notes.txt").write_text("not a table")
    cases_df = read_input(spark, f"{tmp_path}/*.csv", layouts.DAILY_CASES)
    assert_rows(cases_df, [(20200301, 5), (20200302, None), (20200303, -7)])


def test_reads_compressed_csv(spark, tmp_path):
    (tmp_path / "words.csv.gz").write_bytes(gzip.compress(b"word\nthe\n"))
    assert_rows(read_stop_words(spark, str(tmp_path)), [("the",)])


def test_reads_thousands_of_files_with_mixed_headers(spark, tmp_path):
    for value in range(2001):
        header = ["date", "area.name", " positiveIncrease"]
        row = [20200301, "x", value]
        step = (1, -1)[value % 2]
        line_end = ("\n", "\r\n")[value % 3 == 0]
        write_csv(tmp_path / f"{value}.csv", header[::step], [row[::step]], line_end)
    cases_df = read_input(spark, str(tmp_path), layouts.DAILY_CASES)
    assert_rows(cases_df, [(20200301, value) for value in range(2001)])


def test_small_files_are_listed_and_opened_by_a_few_tasks(spark, tmp_path, monkeypatch):
    n_files = 40 * spark.sparkContext.defaultParallelism
    for word in range(n_files):
        write_csv(tmp_path / f"{word}.csv" / "part-0.csv", ["word"], [(word,)])
    for method_name in ("head", "data_files"):
        monkeypatch.setattr(
            files.Files, method_name, lambda *_: pytest.fail("went file by file")
        )
    with counting_tasks(spark) as task_counts:
        words_df = read_stop_words(spark, str(tmp_path))
    assert 0 < sum(task_counts) < n_files / 2
    assert_rows(words_df, [(str(word),) for word in range(n_files)])


def test_distributed_listing_and_headers_match_sequential_reads(
    spark, tmp_path, monkeypatch
):
    bom, long_line = b"\xef\xbb\xbf", b"x" * 8191
    samples = [
        b"a,b\r1,2\r",
        b"a,b\r",
        b"a,b",
        b"\r\n\na\r\n1",
        b"\n",
        b"",
        b" \na\n",
        b"\xff\n",
    ]
    samples += [
        bom + b"\n\xc3\xa9\r\n",
        bom + b"\n",
        long_line + b"\r\n1",
        b"large\r\n" + 3 * long_line,
    ]
    contents = {f"{i} %20[+].csv": sample for i, sample in enumerate(samples)}
    contents |= dict.fromkeys(
        ["_a=1/b.csv", "c/_d.csv", "c/.e/f.csv", "c/g=1/h.txt"], b"word\n"
    )
    folder = tmp_path / "_store" / "landing"
    fs = files.Files(spark)
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    (folder / "c" / "_spark_metadata").mkdir()
    monkeypatch.setattr(files, "SMALL_FILE_BYTES", 20_000)
    for pattern in (str(folder), f"{folder}/*", f"{folder}/c"):
        heads = files.read_file_heads(spark, [pattern])
        expected = {path: Header.of(fs, path) for path in fs.data_files(pattern)}
        assert (
            expected
            and {path: Header.parse(head) for path, head in heads.items()} == expected
        )


def test_directory_and_glob_sources_include_nested_part_files(spark, tmp_path):
    for path in ("x.csv", "big.csv/part-0.csv", "big.csv/_temporary/part-1.csv"):
        write_csv(tmp_path / path, ["word"], [(path,)])
    for source in (str(tmp_path), f"{tmp_path}/*.csv"):
        assert_rows(
            read_stop_words(spark, source), [("x.csv",), ("big.csv/part-0.csv",)]
        )
    original_fingerprint = fingerprint(spark, str(tmp_path))
    write_csv(tmp_path / "big.csv" / "part-1.csv", ["word"], [("new",)])
    assert fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_optional_column_is_null_for_files_that_omit_it(spark, tmp_path):
    write_csv(tmp_path / "full.csv", ["post_id", "date", "text"], [(7, "then", "full")])
    write_csv(tmp_path / "narrow.csv", ["date", "text"], [("now", "narrow")])
    posts_df = read_input(spark, str(tmp_path), layouts.POSTS)
    assert_rows(posts_df.select("post_id", "text"), [(7, "full"), (None, "narrow")])


@pytest.mark.parametrize(
    ("row", "problem"),
    [
        (("NY", 20200301, 5), "area_id is 'NY'"),
        ((1, 20200301, "1,204"), "value is '1,204'"),
    ],
)
def test_malformed_key_or_value_raises_instead_of_casting_to_null(
    spark, tmp_path, row, problem
):
    path = write_csv(tmp_path / "cases.csv", ["area_id", "date", "value"], [row])
    with pytest.raises(PySparkException, match=f"cases.csv: {problem}"):
        read_input(spark, path, layouts.AREA_CASES).collect()
    raw_df = make_df(
        spark, "area_id string, date string, value string", [tuple(map(str, row))]
    )
    with pytest.raises(PySparkException, match=problem):
        read_input(spark, raw_df, layouts.AREA_CASES).collect()


def test_file_name_is_derived_from_source_file_or_part_directory(spark, tmp_path):
    for path in (
        "one day+.csv",
        "two.csv/part-0.csv",
        "file_name=2%3A30.csv/part-1.csv",
    ):
        write_csv(tmp_path / path, ["word1", "n", "date"], [("a", 1, "2020-03-01")])
    unigrams_df = read_input(spark, f"{tmp_path}/*.csv", layouts.UNIGRAM_FILES)
    assert_rows(
        unigrams_df.select("file_name"),
        [("one day+.csv",), ("two.csv",), ("2:30.csv",)],
    )


def test_missing_column_error_includes_column_and_file_name(spark, tmp_path):
    write_csv(tmp_path / "good.csv", ["date", "text"], [])
    write_csv(tmp_path / "wrong.csv", ["day", "text"], [])
    with pytest.raises(
        layouts.MissingColumnError, match="wrong.csv has no column post_date or"
    ):
        read_input(spark, str(tmp_path), layouts.POSTS)
    with pytest.raises(layouts.MissingColumnError, match="no column text"):
        read_input(spark, make_df(spark, "date string", []), layouts.POSTS)


def test_unmatched_glob_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_input(spark, f"{tmp_path}/*.csv", layouts.POSTS)


def test_parquet_columns_are_renamed_and_cast(spark, tmp_path):
    path = f"{tmp_path}/cases.parquet"
    make_df(
        spark, "positiveIncrease double, date int", [(5.0, 20200301)]
    ).write.parquet(path)
    cases_df = read_input(spark, path, layouts.DAILY_CASES)
    assert cases_df.dtypes == list(layouts.DAILY_CASES.types.items())
    assert_rows(cases_df, [(20200301, 5)])


def test_stop_words_default_to_english(spark):
    assert {"the", "don't"} <= {
        row.word for row in read_stop_words(spark, None).collect()
    }


def test_term_lists_preserve_rank_order(spark, tmp_path):
    rows = [(30, "NA"), (2, "z"), (10, "a,b")]
    csv_path = write_csv(tmp_path / "terms.csv", ["term_pos", "term"], rows)
    publish_version(
        make_df(spark, "rank int, term string", rows), f"{tmp_path}/published"
    )
    for source in (csv_path, f"{tmp_path}/published"):
        assert term_lists.read_feature_terms(spark, source) == ["z", "a,b", "NA"]
        assert term_lists.read_feature_terms(spark, source, first=2) == ["z", "a,b"]


def test_long_feature_term_list_is_not_truncated(spark):
    terms_df = spark.range(12_000).selectExpr("string(id) AS term", "-id AS rank")
    assert term_lists.read_feature_terms(spark, terms_df) == [
        str(i) for i in reversed(range(12_000))
    ]
