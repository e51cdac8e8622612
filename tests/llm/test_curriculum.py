"""Tests for source mix targets and curriculum schedules. All documents are synthetic."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.llm.support import (
    DOC_WITH_SOURCE_SCHEMA,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows, make_df
from wordtide.llm import queries
from wordtide.llm.curriculum import (
    assign_schedules_round_robin,
    apply_training_order,
    plan_curriculum,
)

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def redistribute_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, target in targets.items()
            if target > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_cumulative_source_progress_matches_schedule_integral(spark, nothing_is_small):
    cases = {
        "falls": ([2.0, 0.0], lambda t: 2 * t - t * t),
        "level": ([1.0], lambda t: t),
        "late": ([0.0, 0.0, 4.0], lambda t: 4 * max(t - 0.5, 0) ** 2),
    }
    docs = make_df(
        spark,
        DOC_WITH_SOURCE_SCHEMA,
        [(i, list(cases)[i % 3], "word " * 10) for i in range(600)],
    )
    schedules_df = make_df(
        spark,
        SCHEDULE_SCHEMA,
        [(source, knots) for source, (knots, _) in cases.items()],
    )
    plan_rows = (
        plan_curriculum(docs, schedules_df, volume=1.5).orderBy("position").collect()
    )

    assert [row.position for row in plan_rows] == list(range(0, 9000, 10))
    assert [row.moment for row in plan_rows] == sorted(row.moment for row in plan_rows)
    for source, (_, integral) in cases.items():
        source_rows = [row for row in plan_rows if row.document.source == source]
        assert [row.epoch for row in source_rows] == [0] * 200 + [1] * 100
        assert [integral(row.moment) for row in source_rows] == pytest.approx(
            [(i + 0.5) / 300 for i in range(300)]
        )


def test_assigns_schedules_round_robin_in_code_point_order_nulls_last(spark):
    docs = make_df(
        spark,
        DOC_WITH_SOURCE_SCHEMA,
        [(0, s, "") for s in [None, "😀", "￿", "a", "B", "a"]],
    )
    expected = [
        ("B", [3.0]),
        ("a", [1.0, 2.0]),
        ("￿", [3.0]),
        ("😀", [1.0, 2.0]),
        (None, [3.0]),
    ]
    assert_rows(assign_schedules_round_robin(docs, [[3], [1, 2]]), expected)


def test_handles_edge_case_rows_and_applies_training_order(spark):
    included_rows = [(None, None, "two words")] * 2 + [
        (1, None, "long " * 100_000),
        (2, "a", "one"),
    ]
    excluded_rows = [
        (3, "a", None),
        (4, "a", " \n"),
        (5, "empty", ""),
        (6, "unlisted", "x"),
        (7, "zero", "x"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOC_WITH_SOURCE_SCHEMA, included_rows + excluded_rows)
    )
    schedule_rows = [
        (None, [1.0]),
        ("a", [5.0, 1.0]),
        ("empty", [1.0]),
        ("zero", [0.0]),
        ("unlisted", None),
    ]
    plan_df = plan_curriculum(
        docs, make_df(spark, SCHEDULE_SCHEMA, schedule_rows), volume=9, max_epochs=2
    )
    assert plan_df.where("position IS NULL").count() == len(excluded_rows)

    mixed_df = apply_training_order(docs, plan_df)
    assert_extra_columns_preserved(mixed_df)
    assert_rows(mixed_df.select("doc_id", "source", "text"), included_rows * 2)
    rows = mixed_df.collect()
    assert [row.position for row in rows] == [
        0,
        *accumulate(len(words_of(r.text)) for r in rows[:-1]),
    ]


def test_rejects_negative_weight(spark):
    docs = make_df(spark, DOC_WITH_SOURCE_SCHEMA, [(0, "a", "x")])
    with pytest.raises(Exception, match="finite weights"):
        plan_curriculum(docs, make_df(spark, SCHEDULE_SCHEMA, [("a", [1.0, -1.0])]))


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.build_mix_plan(make_df(spark, DOC_WITH_SOURCE_SCHEMA, [])).collect()
        == []
    )


def test_query_meets_redistributed_targets_and_is_deterministic(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet").collect()
    word_counts = {}
    source_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for doc in docs:
        word_counts[doc.doc_id] = len(words_of(doc.text))
        source_sizes[doc.source] += word_counts[doc.doc_id]
        max_doc_sizes[doc.source] = max(
            max_doc_sizes[doc.source], word_counts[doc.doc_id]
        )
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(
        source_sizes,
        {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted_sources)},
        1.5,
        2,
    )

    rows = queries.source_mix(spark, sample_folder).collect()
    sampled_sizes = Counter()
    assert {row.doc_id: row.size for row in rows} == word_counts
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert_rows(queries.source_mix(other_session, sample_folder), rows, tolerance=0)
