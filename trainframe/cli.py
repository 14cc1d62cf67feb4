"""Command-line interface for running jobs and queries. Exits with a non-zero status on failure."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trainframe.operators.tokenizers import tokenize, build_word_segmenter
from trainframe.plans import jobs, predictions
from trainframe.queries import files, flowers, runs, sentiment, texts, wines
from trainframe.streaming import streams
from trainframe.workspace import write_table

_JOBS = {
    "column-profile": jobs.column_profile,
    "typed-table": jobs.typed_table,
    "flower-classification": jobs.flower_classification,
    "flower-cross-validation": jobs.flower_cross_validation,
    "wine-regression": jobs.wine_regression,
    "own-columns-regression": jobs.own_columns_regression,
    "review-split": jobs.review_split,
    "review-sentiment": jobs.review_sentiment,
    "review-train-test": jobs.review_train_test,
    "flower-predict": predictions.flower_predict,
    "wine-predict": predictions.wine_predict,
    "review-predict": predictions.review_predict,
}
_PREDICTION_JOBS = (
    predictions.flower_predict,
    predictions.wine_predict,
    predictions.review_predict,
)
_REGRESSION_JOBS = jobs.wine_regression, jobs.own_columns_regression
_TEXT_JOBS = jobs.review_sentiment, jobs.review_train_test
_TOKENIZING_JOBS = *_TEXT_JOBS, predictions.review_predict
_MAX_ROWS_SHOWN = 50


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (files, flowers, wines, texts, sentiment, runs, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    add_arg = parser.add_argument
    if job is jobs.flower_cross_validation:
        add_arg("source", help="a Parquet table of flowers")
        add_arg("--folds", type=int, help="five by default")
    else:
        add_arg("source", help="CSV files, or a .parquet table of deliveries")
    if job is jobs.review_train_test:
        add_arg("test_source", help="the files to test on")
    if job in _PREDICTION_JOBS:
        add_arg("model", help="the folder `model` that a training job wrote")
    add_arg("output", help="the folder for the job's tables")
    if job in (jobs.column_profile, jobs.typed_table, jobs.own_columns_regression):
        add_arg("--separator", help="a semicolon by default")
    if job is jobs.typed_table:
        add_arg("--names", nargs="+", help="the columns of files without a header")
        add_arg(
            "--fallback", help="the encoding of files that are not UTF-8, such as GBK"
        )
        add_arg(
            "--tolerance",
            type=float,
            help="the percentage of a column that may miss its type",
        )
    if job in _TOKENIZING_JOBS:
        add_arg("--lexicon", help="Parquet of word and freq; else by character")
    if job in (
        jobs.column_profile,
        jobs.typed_table,
        jobs.review_split,
        *_PREDICTION_JOBS,
    ):
        return
    add_arg("--epochs", type=int)
    add_arg("--learning-rate", type=float)
    add_arg("--batch-size", type=int)
    add_arg("--weight-decay", type=float)
    add_arg(
        "--shards", type=int, help="how many copies of the network train side by side"
    )
    add_arg("--seed", type=int, help="for the weights and the batches")
    if job in _TEXT_JOBS:
        add_arg("--length", type=int, help="tokens per sequence")
        add_arg(
            "--input-size", type=float, help="the first layer starts this much smaller"
        )
        add_arg("--resume", action="store_true", help="go on after a stop")
    else:
        add_arg("--hidden", type=int, help="the width of both hidden layers")
        add_arg("--dropout", type=float)
    if job in _REGRESSION_JOBS:
        add_arg("--patience", type=int, help="how many epochs may pass without a gain")
    if job is jobs.own_columns_regression:
        add_arg("--target", help="the column to predict; quality by default")
        add_arg("--features", nargs="+", help="by default, all other columns")
    if job is jobs.review_sentiment:
        add_arg(
            "--split-by-folder",
            action="store_true",
            help="the source has train, test and val",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("trainframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_doc_summary(job), argument_default=argparse.SUPPRESS
        )
        _add_job_arguments(job_parser, job)
    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of the standard tables."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("tables", help="the folder that holds <table>.parquet")
    query_parser.add_argument(
        "output", help="the folder for `result` and whatever the query stores"
    )
    return parser


def _run_query(spark: SparkSession, name: str, tables: str, output: str) -> DataFrame:
    query = discover_queries()[name]
    accepts_output = "output" in inspect.signature(query).parameters
    return query(spark, tables, output) if accepts_output else query(spark, tables)


def _run_job(
    spark: SparkSession, job: Callable, lexicon: str | None = None, **options
) -> DataFrame:
    if job in _TOKENIZING_JOBS:
        options["tokenizer"] = (
            build_word_segmenter(spark.read.parquet(lexicon)) if lexicon else tokenize
        )
    return job(spark, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, write its result to `<output>/result`, and show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{_get_doc_summary(query)}")
        return
    spark = (
        SparkSession.builder.appName(f"trainframe {command}")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    if command == "query":
        result_df = _run_query(spark, **options)
    else:
        result_df = _run_job(spark, _JOBS[command], **options)
    write_table(result_df, f"{options['output']}/result").show(_MAX_ROWS_SHOWN)
