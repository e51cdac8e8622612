"""Tests for per-source boilerplate line removal. All test pages are synthetic."""

import re

from tests.llm.support import (
    DOC_WITH_SOURCE_SCHEMA,
    assert_extra_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, make_df
from wordtide.llm import queries, queries_sql
from wordtide.llm.boilerplate import strip_boilerplate


def run_strip_boilerplate(spark, rows, **settings):
    result_df = strip_boilerplate(
        make_df(spark, DOC_WITH_SOURCE_SCHEMA, rows), **settings
    )
    return {row.doc_id: row.text for row in result_df.collect()}


def test_line_frequency_is_computed_per_source(spark):
    small_source_rows = [(i, "small", f"Menu\nstory {i}") for i in range(3)]
    large_source_rows = [
        (i, "large", f"Menu\nstory {i}" if i < 13 else f"story {i}")
        for i in range(10, 20)
    ]
    texts = run_strip_boilerplate(
        spark, small_source_rows + large_source_rows, max_ratio=0.5, min_pages=2
    )
    assert (texts[0], texts[10]) == ("story 0", "Menu\nstory 10")


def test_keeps_lines_at_max_ratio_and_duplicates_within_a_page(spark):
    rows = [
        (0, "a", "half\nmost\necho\necho\necho"),
        (1, "a", "half\nmost"),
        (2, "a", "most"),
    ]
    texts = run_strip_boilerplate(
        spark, [*rows, (3, "a", None)], max_ratio=0.5, min_pages=2
    )
    assert texts == {0: "half\necho\necho\necho", 1: "half", 2: "", 3: None}


def test_keeps_lines_of_source_below_min_pages(spark):
    assert run_strip_boilerplate(spark, [(0, "a", "twice"), (1, "a", "twice")]) == {
        0: "twice",
        1: "twice",
    }


def test_handles_edge_case_rows(spark, nothing_is_small):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    rows = [(None, None, "\n  Home\t\r\nbody \r\n")] * 2
    rows += [(1, None, "Home\n\nother"), (2, None, "")]
    rows += [
        (3, "long", long_text),
        (4, "long", long_text + "\nend"),
        (5, "long", None),
    ]
    pages_df = with_conflicting_columns(make_df(spark, DOC_WITH_SOURCE_SCHEMA, rows))
    result_df = strip_boilerplate(pages_df, max_ratio=0.6, min_pages=2)
    assert_extra_columns_preserved(result_df)
    expected = [(None, "\nbody \r\n", 4, 1)] * 2 + [(1, "\nother", 3, 1), (2, "", 1, 0)]
    expected += [(3, "", 50_000, 50_000), (4, "end", 50_001, 50_000), (5, None, 0, 0)]
    assert_rows(result_df.select("doc_id", "text", "n_lines", "n_dropped"), expected)


def test_empty_input_returns_no_rows(spark):
    assert run_strip_boilerplate(spark, []) == {}


def test_query_matches_sql_without_python_udfs_or_text_shuffle(spark, sample_folder):
    result_df = queries.documents_without_boilerplate(spark, sample_folder)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange hash", get_physical_plan(result_df)
    )
    assert_matches_sql(
        result_df, queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE, sample_folder
    )
    assert result_df.where("n_dropped > 0").count() > 0
