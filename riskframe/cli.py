"""Credit-risk jobs on Spark. DATA_DIR holds the input tables as CSV files with a header or as Parquet."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskframe import schema
from riskframe.learning.boosting import Boosting
from riskframe.plans.features import FeatureInputs, FeatureMatrix
from riskframe.plans.raw_tables import load_csv_tables
from riskframe.plans.recipe import CLASSIC_CONFIG, NULL_AWARE_CONFIG
from riskframe.plans.scoring import Scorer
from riskframe.plans.training import Experiment, Settings, train_and_predict
from riskframe.plans.tuning import Budget, tune
from riskframe.queries import (
    categories,
    features,
    histories,
    inputs,
    models,
    scores,
    searches,
    streams,
    updates,
)
from riskframe.session import get_session
from riskframe.sources.prediction_store import PredictionStore
from riskframe.sources.tables import find_input, read_table, read_tables
from riskframe.streaming import jobs

log = logging.getLogger(__name__)

RECIPES = {"classic": CLASSIC_CONFIG, "null-aware": NULL_AWARE_CONFIG}
_QUERY_MODULES = (
    inputs,
    categories,
    histories,
    features,
    models,
    scores,
    searches,
    updates,
    streams,
)
_QUERY_OPTIONS = {
    "output": "keep what the query writes in this folder",
    "batch": "a name for these deliveries; by default they are known by their content",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    try:
        arguments.job(get_session(f"riskframe {arguments.command}"), arguments)
    except schema.InputError as error:
        log.error("%s", error)
        return 1
    return 0


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`riskframe.queries`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the eight raw CSV files into typed tables and show their control totals."""
    types_by_table = dict.fromkeys(schema.RAW_TABLES)
    totals_df = load_csv_tables(
        spark, arguments.data_dir, types_by_table, arguments.output, arguments.multiline
    )
    totals_df.orderBy("table_name", "column_name").show(1000, truncate=False)


def _features(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the train and test feature tables and the category dictionaries."""
    tables = read_tables(spark, arguments.data_dir, schema.FEATURE_TABLES)
    feature_inputs = FeatureInputs.prepare(tables, arguments.narrow)
    matrix = FeatureMatrix.build(
        feature_inputs, arguments.output, RECIPES[arguments.recipe]
    )
    log.info("Wrote %d features to %s", len(matrix.layout.features), arguments.output)


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Cross-validate boosted trees and write the two blended score files."""
    result = train_and_predict(
        spark,
        arguments.data_dir,
        arguments.output,
        _build_settings(arguments),
        arguments.run_folder,
    )
    result.top_features.show(100, truncate=False)


def _tune(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Tune hyperparameters, export the trials and refit the best model."""
    budget = Budget(arguments.trials, arguments.random_trials)
    tune(
        spark,
        arguments.data_dir,
        arguments.output,
        _build_settings(arguments),
        budget,
        arguments.run_folder,
    )


def _fit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fit models and save them with the artifacts needed for scoring."""
    experiment = Experiment(
        spark,
        arguments.data_dir,
        _build_settings(arguments),
        arguments.output,
        schema.TRAINING_TABLES,
    )
    log.info(
        "Saved run %s to %s",
        Scorer.fit(experiment, arguments.per_fold).run_id,
        arguments.output,
    )


def _score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Score the test applications with saved models and add the scores to a prediction store."""
    scorer = Scorer.load(spark, arguments.models)
    applications_df = read_table(
        spark, arguments.data_dir, schema.TEST, text=scorer.featurizer.layout.categories
    )
    store = PredictionStore(spark, arguments.output)
    if not store.save_part(
        scorer.score(applications_df), scorer.run_id, arguments.batch
    ):
        log.warning(
            "The store already holds batch %s of run %s", arguments.batch, scorer.run_id
        )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally update a result as Parquet files arrive in an input table's folder."""
    folder = find_input(spark, arguments.data_dir, arguments.table, (".parquet", ""))
    reader = spark.readStream.schema(spark.read.parquet(folder).schema).option(
        "maxFilesPerTrigger", arguments.files
    )
    job = jobs.JOB_OF_TABLE[arguments.table](reader.parquet(folder), arguments.output)
    job.start(arguments.every).awaitTermination()
    job.read().show(truncate=60)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in query and show its first rows."""
    options = {
        name: getattr(arguments, name)
        for name in _QUERY_OPTIONS
        if getattr(arguments, name, None)
    }
    if getattr(arguments, "trees", None) is not None:
        defaults = inspect.signature(arguments.query).parameters["settings"].default
        options["settings"] = replace(
            defaults, boosting=replace(defaults.boosting, n_trees=arguments.trees)
        )
    arguments.query(spark, arguments.data_dir, **options).show(
        arguments.rows, truncate=60
    )


def _build_settings(arguments: argparse.Namespace) -> Settings:
    return Settings(
        boosting=Boosting(n_trees=arguments.trees).with_trial(dict(arguments.set)),
        recipe=RECIPES[arguments.recipe],
        narrow_types=arguments.narrow,
        debug=arguments.debug,
    )


def _parameter(assignment: str) -> tuple[str, float]:
    name, _, value = assignment.partition("=")
    if not Boosting.can_apply(name):
        raise argparse.ArgumentTypeError(
            f"the learner has no parameter {name!r}, only {', '.join(vars(Boosting()))}"
        )
    param_type = type(getattr(Boosting, name))
    return name, bool(int(value)) if param_type is bool else param_type(value)


def _build_parser() -> argparse.ArgumentParser:
    io_options = argparse.ArgumentParser(add_help=False)
    io_options.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder of the input tables"
    )
    io_options.add_argument("output", metavar="OUTPUT", help="folder to write to")

    feature_options = argparse.ArgumentParser(add_help=False, parents=[io_options])
    feature_options.add_argument(
        "--recipe",
        choices=RECIPES,
        default="classic",
        help="how missing values become features",
    )
    feature_options.add_argument(
        "--narrow",
        action="store_true",
        help="narrow the number types of the inputs first",
    )

    fit_options = argparse.ArgumentParser(add_help=False, parents=[feature_options])
    fit_options.add_argument(
        "--trees",
        type=int,
        default=Boosting.n_trees,
        help="tree limit (default: %(default)s)",
    )
    fit_options.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the learner",
    )
    fit_options.add_argument(
        "--debug",
        action="store_true",
        help="trial run on the first 10,000 rows of each table",
    )

    resume_options = argparse.ArgumentParser(add_help=False, parents=[fit_options])
    resume_options.add_argument(
        "--run-folder",
        help="keep progress and models here, and go on from what it holds",
    )

    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        command_parser.set_defaults(job=job)
        return command_parser

    add_command("load", _load, io_options).add_argument(
        "--multiline", action="store_true", help="allow line breaks in fields"
    )
    add_command("features", _features, feature_options)
    add_command("train", _train, resume_options)
    tune_parser = add_command("tune", _tune, resume_options)
    tune_parser.add_argument(
        "--trials", type=int, default=Budget.n_trials, help="default: %(default)s"
    )
    tune_parser.add_argument(
        "--random-trials",
        type=int,
        default=Budget.n_random,
        help="default: %(default)s",
    )
    add_command("fit", _fit, fit_options).add_argument(
        "--per-fold", action="store_true", help="one early-stopped model per fold"
    )
    score_parser = add_command("score", _score, io_options)
    score_parser.add_argument(
        "--models",
        required=True,
        help="the output folder of fit, or the model folder of tune",
    )
    score_parser.add_argument(
        "--batch",
        required=True,
        help="a name for these applications; each name is stored once",
    )

    stream_parser = add_command("stream", _stream, io_options)
    stream_parser.add_argument(
        "--table", choices=jobs.JOB_OF_TABLE, required=True, help="the table to watch"
    )
    stream_parser.add_argument(
        "--every", help='keep running, as in "1 minute"; by default stop once caught up'
    )
    stream_parser.add_argument(
        "--files",
        type=int,
        default=1000,
        help="most files per batch (default: %(default)s)",
    )

    query_subparsers = add_command("query", _query).add_subparsers(
        metavar="NAME", required=True
    )
    for name, function in get_builtin_queries().items():
        query_parser = query_subparsers.add_parser(
            name, help=function.__doc__.splitlines()[0], description=function.__doc__
        )
        query_parser.set_defaults(query=function)
        query_parser.add_argument(
            "data_dir", metavar="DATA_DIR", help="folder of the input tables"
        )
        query_parser.add_argument(
            "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
        )
        query_params = inspect.signature(function).parameters
        for option in sorted(_QUERY_OPTIONS.keys() & query_params):
            query_parser.add_argument(f"--{option}", help=_QUERY_OPTIONS[option])
        if "settings" in query_params:
            default_trees = query_params["settings"].default.boosting.n_trees
            query_parser.add_argument(
                "--trees", type=int, help=f"tree limit (default: {default_trees})"
            )
    return parser
