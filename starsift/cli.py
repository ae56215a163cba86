"""The command line: list the jobs, run one, train on CSV exports, or try a model on some texts."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starsift.errors import MissingColumnsError, NotFittedError
from starsift.models.saved import saved_scorer
from starsift.models.training import TrainingSettings
from starsift.operators.sampling import DEFAULT_SEED
from starsift.operators.scoring import analyze_texts
from starsift.plans.catalog import JOBS
from starsift.plans.end_to_end import run_exports
from starsift.plans.inputs import word_lists
from starsift.session import build_session
from starsift.sources.scratch import temporary_tables
from starsift.sources.store import Store


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a session if ``spark`` is not provided."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:28} {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = spark or build_session(arguments.master, dict(arguments.conf))
    try:
        with temporary_tables(spark):
            arguments.handler(spark, arguments).show(arguments.show, truncate=60)
    except (MissingColumnsError, NotFittedError) as error:
        raise SystemExit(f"starsift: {error}") from error


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.job]
    options = {name: _parse_value(text) for name, text in arguments.option}
    if arguments.output:
        options["output_dir"] = arguments.output
    parameters = inspect.signature(job).parameters
    valid_options = list(parameters)[2:]
    result_dir = (
        None if "output_dir" in valid_options else options.pop("output_dir", None)
    )
    if unknown_options := sorted(set(options) - set(valid_options)):
        raise SystemExit(
            f"starsift: {arguments.job} takes {valid_options}, not {unknown_options}"
        )
    for name, value in options.items():
        if isinstance(value, dict):
            options[name] = replace(parameters[name].default, **value)

    result = job(spark, arguments.data, **options)
    return (
        Store(spark, result_dir).write(arguments.job, result) if result_dir else result
    )


def _run_training(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return run_exports(
        spark,
        arguments.input,
        arguments.output,
        arguments.sample_size,
        arguments.seed,
        *word_lists(spark, arguments.word_lists),
        settings=TrainingSettings(epochs=arguments.epochs, shards=arguments.shards),
    )


def _run_analysis(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return analyze_texts(
        spark, arguments.texts, *saved_scorer(Store(spark, arguments.model))
    )


def _build_parser() -> argparse.ArgumentParser:
    kv_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument("--conf", help="a Spark setting", **kv_kwargs)
    common.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )

    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser(
        "run", parents=[common], help="run a job on a data folder"
    )
    run.set_defaults(handler=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument("--output", help="folder to store the results in")
    run.add_argument(
        "--option", help="a parameter of the job, such as seed=7", **kv_kwargs
    )

    train = commands.add_parser("train", parents=[common], help="train on CSV exports")
    train.set_defaults(handler=_run_training)
    train.add_argument("--input", required=True, help="folder with the CSV files")
    train.add_argument(
        "--output", required=True, help="folder for results; a rerun resumes there"
    )
    train.add_argument("--sample-size", type=int, help="use only this many reviews")
    train.add_argument("--seed", type=int, default=DEFAULT_SEED)
    train.add_argument("--epochs", type=int, default=TrainingSettings.epochs)
    train.add_argument("--shards", type=int, default=TrainingSettings.shards)
    train.add_argument(
        "--word-lists", help="folder with the tables stop_words and noun_lemmas"
    )

    analyze = commands.add_parser("analyze", parents=[common], help="label some texts")
    analyze.set_defaults(handler=_run_analysis)
    analyze.add_argument(
        "--model", required=True, help="output folder of a training job"
    )
    analyze.add_argument("texts", nargs="+", type=_review, metavar="TEXT")
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _review(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("a review must not be empty")
    return text


def _parse_value(text: str) -> Any:
    """Parse an option value as JSON, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
