"""Command-line interface. Each job is a subcommand whose keyword-only parameters become options."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import wordtide
from wordtide.models.estimators import ESTIMATORS
from wordtide.plans import (
    areas,
    forecast,
    ingest,
    runs,
    selection,
    serving,
    updates,
    vocabulary,
)
from wordtide.plans.stages import stage_folders
from wordtide.queries.catalog import Query, all_queries
from wordtide.session import get_session
from wordtide.sources.tables import read_reports, write_table
from wordtide.streaming import reports, terms

COMMANDS: dict[str, Callable] = {
    "ingest-posts": ingest.ingest_posts,
    "ingest-unigrams": ingest.ingest_unigrams,
    "ingest-cases": ingest.ingest_cases,
    "audit-null-fields": ingest.audit_null_fields,
    "merge-unigrams": updates.merge_unigram_files,
    "merge-reports": updates.merge_case_reports,
    "merge-revisions": updates.merge_case_revisions,
    "export-table": updates.export_table,
    "list-unused-folders": updates.list_unused_folders,
    "text-vocabulary": vocabulary.build_text_vocabulary,
    "count-vocabulary": vocabulary.build_count_vocabulary,
    "select": selection.select_terms,
    "select-on-training-days": selection.select_terms_on_training_days,
    "select-by-lasso": selection.select_terms_by_lasso,
    "select-phrases": selection.select_phrases,
    "examples": forecast.build_examples,
    "forecast-baseline": forecast.forecast_baseline,
    "forecast-linear": forecast.forecast_linear,
    "forecast-forest": forecast.forecast_forest,
    "forecast-from-text": forecast.forecast_from_text,
    "compare-models": forecast.compare_models,
    "train": serving.train_ensemble,
    "forecast-open-days": serving.forecast_open_days,
    "run-from-counts": runs.run_from_counts,
    "run-from-posts": runs.run_from_posts,
    "run-from-both": runs.run_from_both_sources,
    "fit-area-baselines": areas.fit_area_baselines,
    "forecast-area-baselines": areas.forecast_area_baselines,
    "forecast-pooled-linear": areas.forecast_pooled_linear,
    "forecast-pooled-forest": areas.forecast_pooled_forest,
    "compare-area-models": areas.compare_area_models,
    "follow-term-counts": terms.follow_term_counts,
    "follow-vocabulary": terms.follow_vocabulary,
    "follow-forecasts": terms.follow_forecasts,
    "follow-labels": reports.follow_labels,
    "follow-baseline-errors": reports.follow_baseline_errors,
    "follow-area-examples": reports.follow_area_examples,
}

OPTION_HELP = {
    "posts": "posts with the columns date and text",
    "unigrams": "word counts with the columns word1, n and date",
    "cases": "case reports with the columns date and positiveIncrease, and area_id for area jobs",
    "revisions": "corrected case reports, which also have revision_id and revised_at",
    "stop_words": "table with a column word; without it, Spark's English stop words",
    "vocabulary": "term list to choose from: a job's output, or a table of term and term_pos",
    "terms": "term list to use as features: a job's output, or a table of term and term_pos",
    "models": "output folder of the job that fitted the models",
    "table": "folder of a table that a merge or a stream keeps",
    "dataset": "folder of inputs named <table>.parquet or <table>.csv",
    "output": "folder for the results",
    "size": "length of the term list",
    "vocabulary_size": "length of the vocabulary",
    "term_count": "how many terms, from the top of the list, become features",
    "min_length": "shortest term to count",
    "min_uses": "a phrase used less often in all is not scored",
    "daily_minimum": "a term used less often on a day counts as unused on it",
    "start": "first day to use, as yyyy-mm-dd",
    "cutoff": "first test day, as yyyy-mm-dd",
    "train_fraction": "share of the days, earliest first, to train on",
    "fraction": "share of the input rows to sample",
    "seed": "seed of all random draws",
    "shards": "number of ensemble members, each trained on its own days",
    "members": "number of models, each trained on its own draw of days",
    "days_ahead": "how many days ahead to look",
    "estimator": f"kind of model: {', '.join(ESTIMATORS)}",
    "tree_count": "trees per ensemble member",
    "split_points": "quantiles of a feature at which a tree may split",
    "max_depth": "deepest level of a tree",
    "penalty": "weight of the L1 penalty",
    "strict": "fail on a malformed count instead of quarantining its row",
    "stage": "run just this stage, after any earlier ones that are not finished",
    "period": "partition the stored tables by day, week or month",
    "labelled_only": "forecast only days whose next figure is known",
    "state_partitions": "parts of the running totals; without it, spark.sql.shuffle.partitions",
    "files_per_batch": "most files to read in one micro-batch",
    "every": "keep running and poll at this interval, such as '5 minutes'; without it, catch up",
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    help_text = OPTION_HELP[parameter.name]
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    convert = date.fromisoformat if param_type is date else param_type
    if param_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=convert, required=True, help=help_text)
    else:
        default_hint = (
            "" if parameter.default is None else f" (default: {parameter.default})"
        )
        parser.add_argument(
            flag, type=convert, default=parameter.default, help=help_text + default_hint
        )


def _add_command(
    subparsers: argparse.Action, name: str, job: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    command_parser = subparsers.add_parser(name, help=summary, description=description)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(command_parser, parameter)
    return command_parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="wordtide", description=wordtide.__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, job in COMMANDS.items():
        _add_command(subparsers, name, job).set_defaults(job=job)

    summary = "Run one of the ready-made analyses on a folder of tables."
    analysis_subparsers = subparsers.add_parser(
        "analyze", help=summary, description=summary
    ).add_subparsers(metavar="analysis", required=True)
    for name, query in all_queries().items():
        analysis_parser = _add_command(analysis_subparsers, name, query)
        analysis_parser.add_argument(
            "--dataset", required=True, help=OPTION_HELP["dataset"]
        )
        analysis_parser.add_argument(
            "--output", required=True, help=OPTION_HELP["output"]
        )
        analysis_parser.set_defaults(job=partial(_store_analysis, query))
    return parser


def _store_analysis(
    query: Query, spark: SparkSession, *, dataset: str, output: str, **settings: object
) -> DataFrame:
    return write_table(query(spark, dataset, **settings), output, query.__name__)


def _show_results(spark: SparkSession, result: DataFrame, output: str) -> None:
    result.show(truncate=40)
    for folder in (output, *stage_folders(spark, output)):
        for name, report in read_reports(spark, folder).items():
            if not name.endswith("_chart"):
                print(f"{folder}/reports/{name}")
                report.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and reports, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(wordtide.__name__).setLevel(logging.INFO)
    spark = get_session()
    try:
        result = job(spark, **options)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"wordtide: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        _show_results(spark, result, options["output"])
    return 0
