"""Check physical plan properties that matter at scale but do not show up on small inputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_matches_sql, assert_rows, counting_tasks, day, make_df
from wordtide import cluster
from wordtide.operators import scoring
from wordtide.operators.counts import listed_unigram_counts, post_counts
from wordtide.operators.ranking import top_terms_by_count
from wordtide.queries import areas, areas_sql, quality, terms
from wordtide.sources.dataset import Dataset
from wordtide.sources.layouts import UNIGRAMS
from wordtide.sources.readers import read_input


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_operators_bottom_up(df) -> list[str]:
    return re.findall(
        r"^[ :+-]*(\w+(?: hashpartitioning)?)", get_physical_plan(df), re.MULTILINE
    )[::-1]


@pytest.mark.parametrize("query", [terms.post_tokens, terms.post_term_counts])
def test_per_post_queries_do_not_shuffle_by_key(spark, odd_folder, query):
    assert not re.search(
        r"hashpartitioning\((post_id|term)", get_physical_plan(query(spark, odd_folder))
    )


@pytest.mark.parametrize("query", [terms.post_term_counts, terms.corpus_term_counts])
def test_text_is_tokenized_once_from_a_pruned_scan(spark, odd_folder, query):
    plan = get_physical_plan(query(spark, odd_folder))
    assert plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<post_id:bigint,text:string>" in plan


def test_stop_word_join_runs_after_aggregation(spark, odd_folder):
    dataset = Dataset(spark, odd_folder)
    plan = get_physical_plan(post_counts(dataset.posts, dataset.stop_words))
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")


def test_term_filter_is_pushed_down_and_rows_are_parsed_once(spark, odd_folder):
    plan = get_physical_plan(
        listed_unigram_counts(Dataset(spark, odd_folder).unigrams, ["a", "b"])
    )
    assert "In(word1, [a,b])" in plan
    assert "ReadSchema: struct<word1:string,n:string,count_date:string>" in plan
    assert plan.count("RLIKE") == 2


def test_day_partitioned_table_is_pruned_and_not_reparsed(spark, tmp_path):
    counts_df = make_df(spark, "day date, term string, n bigint", [(day(0), "a", 1)])
    counts_df.write.partitionBy("day").parquet(f"{tmp_path}/counts")
    filtered_df = listed_unigram_counts(
        read_input(spark, f"{tmp_path}/counts", UNIGRAMS), ["a"]
    )
    plan = get_physical_plan(filtered_df.where(filtered_df.day == day(0)))
    assert (
        re.search(r"PartitionFilters: \[[^]]*2020-03-01", plan) and "RLIKE" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.series_gap_audit,
        quality.relabel_after_revisions,
        areas.area_forecast_accuracy,
        areas.area_ratio_histogram,
        areas.area_walk_forward_ar1,
        areas.area_recursive_forecast,
    ],
)
def test_deduplicates_before_first_of_two_shuffles(spark, odd_folder, query):
    operators = get_operators_bottom_up(query(spark, odd_folder))
    assert operators.count("Exchange hashpartitioning") == 2
    assert operators[operators.index("Exchange hashpartitioning") - 1].endswith(
        "Aggregate"
    )
    assert not any("Join" in operator for operator in operators)


def test_backtest_does_not_sort_or_shuffle_after_exploding_origins(spark, odd_folder):
    operators = get_operators_bottom_up(areas.area_as_of_backtest(spark, odd_folder))
    downstream_operators = operators[operators.index("Generate") :]
    assert "HashAggregate" in downstream_operators
    assert not [
        name
        for name in downstream_operators
        if re.search("Sort|Exchange|Window|ObjectHash", name)
    ]


def test_daily_top_terms_uses_single_scan_and_partial_window_limit(spark, odd_folder):
    top_terms_df = terms.daily_top_terms(spark, odd_folder)
    top_terms_df.collect()
    plan = get_physical_plan(top_terms_df)
    assert plan.count("FileScan parquet [word1") == 1
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_large_top_n_is_ranked_in_salted_buckets_first(spark):
    counts_df = spark.range(5000).selectExpr(
        "id % 2 AS day", "string(id) AS term", "id AS n"
    )
    top_terms_df = top_terms_by_count(counts_df, 1200, by=["day"]).select("rank", "n")
    assert re.search(r"hashpartitioning\(day#\w+, _w", get_physical_plan(top_terms_df))
    assert_rows(top_terms_df, [(1 + i // 2, 4999 - i) for i in range(2400)])


@pytest.mark.parametrize(
    "query",
    [
        quality.point_in_time_counts,
        quality.term_account_concentration,
    ],
)
def test_aggregates_before_shuffle_join_with_large_term_list(
    spark, odd_folder, monkeypatch, query
):
    expected = query(spark, odd_folder).collect()
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", 0)
    result_df = query(session, odd_folder)
    assert re.search(
        r"LeftSemi(.*\n){1,4}.*HashAggregate", get_physical_plan(result_df)
    )
    assert_rows(result_df, expected)


def test_area_term_selection_scales_task_count_with_input_size(
    spark, odd_folder, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    original_conf = session.conf.getAll
    with counting_tasks(session) as baseline_task_counts:
        expected = areas.area_term_selection(session, odd_folder).collect()
    input_bytes = Path(odd_folder, "posts.parquet").stat().st_size
    monkeypatch.setattr(cluster, "SMALL_TASK_BYTES", input_bytes // 20, raising=False)
    with counting_tasks(session) as scaled_task_counts:
        assert_rows(areas.area_term_selection(session, odd_folder), expected)
    assert (
        sum(n >= 20 for n in scaled_task_counts)
        >= sum(n >= 20 for n in baseline_task_counts) + 3
    )
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("broadcast_bytes", [0, cluster.BROADCAST_BYTES])
def test_area_term_scoring_reuses_partitioning_of_counts(
    spark, odd_folder, monkeypatch, broadcast_bytes
):
    session, materialized_dfs = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        areas,
        "materialize",
        lambda df: materialized_dfs.append(df) or cluster.materialize(df),
    )
    assert_matches_sql(
        areas.area_term_selection(session, odd_folder),
        areas_sql.SELECTED_TERMS,
        odd_folder,
    )
    plan = get_physical_plan(materialized_dfs[-1])
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert {re.sub(r"#\d+L?", "", key) for key in shuffle_keys} == {
        "area_id, lot",
        "area_id",
    }
    assert "ShuffledHashJoin" in plan


def test_skewed_area_is_split_across_tasks_and_scored_over_all_days(spark):
    skewed_rows = [(1, day(d), f"t{t:03}", d + 1) for d in range(3) for t in range(200)]
    sparse_rows = [
        (2, day(0), "rare", 1),
        (3, day(0), "unlabelled", 1),
        (None, day(0), "nowhere", 1),
    ]
    day_marker_rows = [
        (area, day(d), None, 1) for area in (1, 2, 3, None) for d in range(4)
    ]
    counts_df = make_df(
        spark,
        "area_id long, day date, term string, n long",
        skewed_rows + sparse_rows + day_marker_rows,
    )
    label_rows = [
        (area, day(d), n)
        for area in (1, 2, None)
        for d, n in enumerate([1, 2, 3, 0, 9])
    ]
    labels_df = make_df(spark, "area_id long, day date, label long", label_rows)
    expected = [
        (1, 1, "t199", 1.0, 4),
        (1, 2, "t198", 1.0, 4),
        (2, 1, "rare", 1 / 15, 4),
    ]
    assert_rows(
        scoring.top_terms_per_series(counts_df, labels_df, ["area_id"], 2), expected
    )
    assert_rows(
        scoring.top_terms_per_series(counts_df.limit(0), labels_df, ["area_id"]), []
    )

    salted_df, _ = scoring._salt_skewed_series(counts_df, labels_df, ["area_id"])
    assert max(salted_df.rdd.glom().map(len).collect()) < len(skewed_rows) * 0.6


def test_broadcasts_are_limited_by_bytes_rather_than_rows(spark, monkeypatch):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", 1000)
    assert cluster.is_broadcastable(
        make_df(spark, "term string", [("short",), (None,)])
    )
    assert not cluster.is_broadcastable(
        make_df(spark, "term string", [("long" * 300,)])
    )
    assert not cluster.is_broadcastable(
        make_df(spark, "terms array<string>", [(["long" * 300],)])
    )
    assert not cluster.is_broadcastable(
        make_df(spark, "bag map<string, int>", [({"unmeasured": 1},)])
    )


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=parallelism)
    assert cluster.spread(partitioned_df) is partitioned_df
    assert (
        cluster.spread(partitioned_df.coalesce(1)).rdd.getNumPartitions() == parallelism
    )


def test_scratch_path_uses_session_checkpoint_dir():
    def make_stub_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert cluster.new_scratch_path(configured_session, "name").startswith(
        "hdfs:///shared/wordtide/name-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.new_scratch_path(make_stub_session({}), "name")
