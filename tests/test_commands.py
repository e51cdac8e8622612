"""End-to-end CLI tests on synthetic CSV files with a known signal."""

import inspect
from pathlib import Path

import numpy as np
import pytest

from tests.support import Stopped, assert_rows, to_compact_date, day, write_csv
from wordtide import cli
from wordtide.plans.selection import select_terms_by_lasso
from wordtide.queries.catalog import all_queries
from wordtide.sources.tables import read_reports
from wordtide.sources.term_lists import read_feature_terms

WORDS = ["fever", "sunny", "match", "lunch"]
WORD_COUNTS = np.random.default_rng(8).integers(5, 40, (61, len(WORDS))).tolist()
CASES = [100] + [100 + 3 * counts[0] for counts in WORD_COUNTS[:-1]]


def write_cases(path, values):
    rows = [(to_compact_date(day(i)), value) for i, value in enumerate(values)]
    return write_csv(path, ["date", "positiveIncrease"], rows[::-1])


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Write input files where next-day cases equal 100 + 3 * the first word's daily count."""
    input_dir = tmp_path_factory.mktemp("inputs")
    for word_idx, word in enumerate(WORDS):
        rows = [
            (word, counts[word_idx], f"{day(i)}T08:00:00Z")
            for i, counts in enumerate(WORD_COUNTS)
        ]
        rows.append((word, "NA", day(0)))
        write_csv(input_dir / "words" / f"{word}.csv", ["word1", "n", "date"], rows)
    texts = [
        " ".join(f"#{word}! the " * n for word, n in zip(WORDS, counts))
        for counts in WORD_COUNTS
    ]
    return {
        "unigrams": f"{input_dir}/words/*.csv",
        "posts": write_csv(
            input_dir / "posts.csv", ["date", "text"], zip(map(day, range(61)), texts)
        ),
        "cases": write_cases(input_dir / "cases.csv", CASES),
        "terms": write_csv(
            input_dir / "terms.csv", ["term_pos", "term"], enumerate(WORDS, start=1)
        ),
    }


@pytest.fixture
def run(spark, inputs):
    """Provide a runner that calls a command with the inputs it accepts and returns its exit code."""

    def run_command(command, **options):
        accepted_params = inspect.signature(cli.COMMANDS[command]).parameters
        options = {
            name: path for name, path in inputs.items() if name in accepted_params
        } | options
        return cli.main(
            [command, *[f"--{k.replace('_', '-')}={v}" for k, v in options.items()]]
        )

    return run_command


def read_rmse(spark, output):
    return read_reports(spark, str(output))["accuracy"].first().rmse


def read_stage_markers(output):
    return {path.stem: path.read_text() for path in output.glob("_finished/*.json")}


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_help_lists_options(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_invalid_header_exits_with_error_message(run, inputs, tmp_path, capsys):
    assert run("forecast-baseline", cases=inputs["terms"], output=tmp_path) == 1
    assert "has no column report_date or date" in capsys.readouterr().err


def test_analyze_lists_analyses_and_writes_results(spark, odd_folder, tmp_path, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["analyze", "--help"])
    assert "series_gap_audit" in capsys.readouterr().out
    cli.main(
        [
            "analyze",
            "series_gap_audit",
            f"--dataset={odd_folder}",
            f"--output={tmp_path}",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/series_gap_audit").count() == 11


def test_every_analysis_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "analyses.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in guide] == []


def test_analyze_accepts_analysis_specific_options(spark, odd_folder, tmp_path):
    path_args = [f"--dataset={odd_folder}", f"--output={tmp_path}"]
    cli.main(["analyze", "shard_sizes", *path_args, "--start=2020-08-30", "--shards=2"])
    assert_rows(spark.read.parquet(f"{tmp_path}/shard_sizes"), [(0, 2), (1, 2)])


@pytest.mark.parametrize(
    ("analysis", "option"),
    [
        ("area_recursive_forecast", "--days-ahead"),
        ("term_lead_correlations", "--days-ahead"),
        ("forecast_bootstrap_bagging", "--members"),
        ("shard_sizes", "--shards"),
    ],
)
def test_analyze_rejects_zero_size_options(
    spark, odd_folder, tmp_path, capsys, analysis, option
):
    path_args = [f"--dataset={odd_folder}", f"--output={tmp_path}"]
    assert cli.main(["analyze", analysis, *path_args, f"{option}=0"]) == 1
    assert "at least" in capsys.readouterr().err


def test_analyze_reads_csv_and_reports_missing_table(spark, tmp_path, capsys):
    write_cases(tmp_path / "daily_cases.csv", CASES)
    path_args = [f"--dataset={tmp_path}", f"--output={tmp_path}"]
    assert cli.main(["analyze", "forecast_ar1", *path_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/forecast_ar1").count() == 12
    assert cli.main(["analyze", "post_tokens", *path_args]) == 1
    assert "neither posts.parquet nor posts.csv" in capsys.readouterr().err


def test_ingested_tables_are_valid_inputs(spark, run, tmp_path):
    run("ingest-unigrams", output=tmp_path)
    run("examples", unigrams=tmp_path / "unigrams" / "status=ok", output=tmp_path)
    examples_df = spark.read.parquet(f"{tmp_path}/examples").select("day", "features")
    assert_rows(examples_df, [(day(i), [*WORD_COUNTS[i], CASES[i]]) for i in range(60)])


def test_downstream_jobs_read_upstream_term_lists(spark, run, tmp_path):
    vocabulary_dir, selection_dir, forecast_dir = (
        f"{tmp_path}/{name}" for name in "vsf"
    )
    assert run("count-vocabulary", output=vocabulary_dir) == 0
    assert run("select", vocabulary=vocabulary_dir, output=selection_dir, size=2) == 0
    assert (
        run(
            "forecast-linear",
            terms=selection_dir,
            output=forecast_dir,
            start=day(10),
            shards=3,
        )
        == 0
    )

    assert sorted(read_feature_terms(spark, vocabulary_dir)) == sorted(WORDS)
    assert read_feature_terms(spark, selection_dir, first=1) == ["fever"]
    for output in (vocabulary_dir, selection_dir, forecast_dir):
        assert_rows(read_reports(spark, output)["skipped_rows"], [("bad_count", 4)])
    scores = read_reports(spark, selection_dir)
    assert (scores["term_scores"].count(), scores["value_score"].first().n_days) == (
        4,
        60,
    )

    reports = read_reports(spark, forecast_dir)
    assert read_rmse(spark, forecast_dir) < 1e-9
    assert reports["split"].first()[:4] == (day(50), 40, 10, 80)
    assert reports["split"].first().test_sd == pytest.approx(np.std(CASES[-10:]))
    assert_rows(reports["shards"], [(0, 14), (1, 13), (2, 13)])
    chart_counts = {
        name: df.count() for name, df in reports.items() if name.endswith("_chart")
    }
    assert chart_counts.pop("trend_chart") == 20
    assert chart_counts == {"lag_chart": 10, "calibration_chart": 10, "ratio_chart": 10}


def test_text_models_outperform_baseline_on_predictive_text(spark, run, tmp_path):
    run("forecast-baseline", output=tmp_path / "baseline")
    run("forecast-forest", output=tmp_path / "forest", tree_count=10, shards=2)
    run("forecast-from-text", output=tmp_path / "text", cutoff=day(48))
    assert read_rmse(spark, tmp_path / "forest") < 0.5 * read_rmse(
        spark, tmp_path / "baseline"
    )
    assert read_rmse(spark, tmp_path / "text") < 1e-9
    vectors_df = read_reports(spark, f"{tmp_path}/text")["test_vectors"]
    assert_rows(vectors_df, [(day(i), WORD_COUNTS[i]) for i in range(48, 60)])


def test_text_forecast_selects_estimator_by_name(spark, run, tmp_path, capsys):
    options = {"output": tmp_path, "cutoff": day(48), "tree_count": 10, "shards": 2}
    assert run("forecast-from-text", estimator="forest", **options) == 0
    assert 0.1 < read_rmse(spark, tmp_path) < 0.5 * np.std(CASES[-12:])
    assert_rows(read_reports(spark, str(tmp_path))["shards"], [(0, 24), (1, 24)])
    assert run("forecast-from-text", estimator="oracle", **options) == 1
    assert "one of linear, forest, boosted" in capsys.readouterr().err


def test_lasso_publishes_nonzero_terms_by_descending_weight(spark, inputs, tmp_path):
    signal = [100] + [
        100 + 3 * counts[2] + 9 * counts[3] for counts in WORD_COUNTS[:-1]
    ]
    job_args = {
        "unigrams": inputs["unigrams"],
        "vocabulary": inputs["terms"],
        "output": f"{tmp_path}/list",
    }
    weights_df = select_terms_by_lasso(
        spark, cases=write_cases(tmp_path / "cases.csv", signal), **job_args
    )
    assert weights_df.count() == 4 and read_feature_terms(
        spark, job_args["output"]
    ) == ["lunch", "match"]


@pytest.fixture(scope="module")
def single_uses(tmp_path_factory):
    """Write one row per word occurrence, repeated 20 times so the signal survives sampling."""
    input_dir = tmp_path_factory.mktemp("uses")
    occurrences = [
        (day(i), word)
        for i, n in enumerate(WORD_COUNTS)
        for word in np.repeat(WORDS, n)
    ] * 20
    return {
        "posts": write_csv(input_dir / "posts.csv", ["date", "text"], occurrences),
        "unigrams": write_csv(
            input_dir / "words.csv",
            ["date", "word1", "n"],
            [(*row, 1) for row in occurrences],
        ),
    }


@pytest.mark.parametrize(
    ("command", "sources", "untouched"),
    [
        ("run-from-counts", ["unigrams"], set()),
        ("run-from-posts", ["posts"], set()),
        ("run-from-both", ["posts", "unigrams"], {"vocabulary"}),
    ],
)
def test_pipeline_resumes_and_reruns_sampled_stages_when_fraction_changes(
    spark, run, single_uses, tmp_path, stop_before, command, sources, untouched
):
    options = {name: single_uses[name] for name in sources} | {
        "output": tmp_path,
        "shards": 1,
    }
    options |= {"cutoff": day(48)} if "posts" in sources else {}
    stop_before("selection/v0000000001/_PUBLISHED")
    with pytest.raises(Stopped):
        run(command, **options)
    partial_markers = read_stage_markers(tmp_path)
    assert (
        run(command, **options) == 0 and read_rmse(spark, tmp_path / "forecast") < 1e-9
    )
    complete_markers = read_stage_markers(tmp_path)
    assert complete_markers["vocabulary"] == partial_markers["vocabulary"]

    assert run(command, **options, fraction=0.5, seed=3) == 0
    assert {
        name
        for name, _ in read_stage_markers(tmp_path).items() & complete_markers.items()
    } == untouched
    assert 0.1 < read_rmse(spark, tmp_path / "forecast") < 0.25 * np.std(CASES[-12:])


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, run, tmp_path, stop_before, capsys
):
    stop_before("selection/v0000000001/_PUBLISHED")
    with pytest.raises(Stopped):
        run("run-from-counts", output=tmp_path)
    before = read_stage_markers(tmp_path)

    assert run("run-from-counts", output=tmp_path) == 0
    after = read_stage_markers(tmp_path)
    assert {name for name in after if after[name] == before.get(name)} == {
        "counts",
        "vocabulary",
    }
    assert read_rmse(spark, tmp_path / "forecast") < 1e-9
    assert "forecast/reports/accuracy" in capsys.readouterr().out


def test_pipeline_reruns_only_invalidated_stages(spark, run, tmp_path):
    cases_path = write_cases(tmp_path / "cases.csv", CASES)

    def run_and_get_executed_stages(**options):
        before = read_stage_markers(tmp_path)
        assert (
            run(
                "run-from-posts",
                cases=cases_path,
                output=tmp_path,
                cutoff=day(48),
                **options,
            )
            == 0
        )
        return {
            name for name, _ in read_stage_markers(tmp_path).items() - before.items()
        }

    assert run_and_get_executed_stages(stage="vocabulary") == {"counts", "vocabulary"}
    assert run_and_get_executed_stages() == {"selection", "forecast"}
    assert run_and_get_executed_stages() == set()
    assert run_and_get_executed_stages(stage="selection") == {"selection"}
    assert run_and_get_executed_stages() == {"forecast"}
    assert run_and_get_executed_stages(shards=2) == {"forecast"}
    write_cases(tmp_path / "cases.csv", CASES[:-1])
    assert run_and_get_executed_stages(shards=2) == {"selection", "forecast"}


def test_pipeline_term_lists_use_only_labelled_training_days(spark, run, tmp_path):
    texts = {
        -9: "unreported " * 99,
        0: "fever " * 6,
        1: "fever " * 9,
        2: "heldout " * 99,
    }
    rows = [(day(offset), text) for offset, text in texts.items()]
    posts_path = write_csv(tmp_path / "posts.csv", ["date", "text"], rows)
    run(
        "run-from-posts",
        posts=posts_path,
        output=tmp_path,
        cutoff=day(2),
        stage="selection",
    )
    assert read_feature_terms(spark, f"{tmp_path}/vocabulary") == ["fever"]
    assert read_feature_terms(spark, f"{tmp_path}/selection") == ["fever"]


def test_daily_scoring_adds_forecasts_incrementally(spark, run, tmp_path):
    previous_cases_path = write_cases(tmp_path / "yesterday.csv", CASES[:-1])
    run("train", cases=previous_cases_path, output=tmp_path / "models")
    run(
        "forecast-open-days",
        cases=previous_cases_path,
        models=tmp_path / "models",
        output=tmp_path,
    )
    for _ in range(2):
        run("forecast-open-days", models=tmp_path / "models", output=tmp_path)
    run("export-table", table=tmp_path / "forecasts", output=tmp_path)
    forecasts_df = spark.read.parquet(f"{tmp_path}/rows").select("day", "prediction")
    assert_rows(
        forecasts_df, [(day(i), 100.0 + 3 * WORD_COUNTS[i][0]) for i in (59, 60)]
    )


def test_scheduled_jobs_run_end_to_end_on_merged_table(spark, run, tmp_path):
    run("merge-unigrams", output=tmp_path)
    merged_input = {"unigrams": tmp_path / "daily_counts"}
    run("count-vocabulary", **merged_input, output=tmp_path / "vocabulary")
    run(
        "select",
        **merged_input,
        vocabulary=tmp_path / "vocabulary",
        output=tmp_path / "selection",
    )
    run(
        "train",
        **merged_input,
        terms=tmp_path / "selection",
        output=tmp_path / "models",
    )
    run(
        "forecast-open-days",
        **merged_input,
        models=tmp_path / "models",
        output=tmp_path,
    )
    run("export-table", table=tmp_path / "forecasts", output=tmp_path)
    forecasts_df = spark.read.parquet(f"{tmp_path}/rows").select("day", "prediction")
    assert_rows(forecasts_df, [(day(60), 100.0 + 3 * WORD_COUNTS[60][0])])
