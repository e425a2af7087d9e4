"""Command-line interface for training, scoring and running the built-in jobs."""

import argparse
import inspect
import json
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.examples import export_examples, read_examples, replay
from riskframe.models.settings import TrainingSettings
from riskframe.models.trained import load_model
from riskframe.models.training import run_training
from riskframe.plans import (
    cleaning,
    evaluation,
    features,
    intake,
    scoring,
    splits,
    statistics,
    streams,
    tracking,
    training,
)
from riskframe.session import build_session
from riskframe.sources import files
from riskframe.sources.exports import read_export, read_records, write_records

_JOB_MODULES = (
    intake,
    cleaning,
    statistics,
    features,
    splits,
    training,
    evaluation,
    tracking,
    scoring,
    streams,
)
_LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"
_RECORDS_HELP = "CSV files, or Parquet files if the path ends in .parquet"
_MODEL_HELP = "a model that training saved, or a folder with the tables model_stats and model_terms"
_CONFIG_HELP = "a TOML file of training settings"


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs keyed by name, ordered from ingestion to scoring."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format=_LOG_FORMAT, filename=args.log_file)
    logging.getLogger("riskframe").setLevel(logging.INFO)
    try:
        args.command(args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _list_jobs(args: argparse.Namespace) -> None:
    """list the ready-made jobs"""
    for name, job in get_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """run a ready-made job over a folder of tables"""
    if args.job not in get_jobs():
        raise ValueError(
            f"There is no job '{args.job}'. The command 'jobs' lists them."
        )
    job = get_jobs()[args.job]
    cli_options = {
        "out_dir": args.out,
        "model_dir": args.model,
        "settings": args.config,
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(
            f"The job {args.job} takes no {' or '.join(sorted(unsupported))}."
        )
    spark = _create_session(args)
    if args.config:
        options["settings"] = _settings(spark, args.config)
    result_df = job(spark, args.data, **options)
    if args.result:
        print(write_records(result_df, args.result))
    else:
        result_df.show()


def _train(args: argparse.Namespace) -> None:
    """train and compare the classifiers, log every run and promote the best"""
    spark = _create_session(args)
    settings = _settings(spark, args.config) if args.config else TrainingSettings()
    settings = replace(settings, label=args.label or settings.label)
    records_df = read_export(spark, args.data, settings.label, not args.single_line)
    outcome = run_training(records_df, args.out, settings)
    results = {
        candidate.model.name: candidate.test.metrics for candidate in outcome.candidates
    }
    champion = {
        "champion": outcome.champion.model.name,
        "saved_in": outcome.champion_dir,
    }
    print(json.dumps({**champion, "results": results}, indent=2))


def _score(args: argparse.Namespace) -> None:
    """write records with their predictions added"""
    spark = _create_session(args)
    model = load_model(spark, args.model)
    records_df = read_records(spark, args.data, not args.single_line)
    print(write_records(model.score(records_df), args.out))


def _predict(args: argparse.Namespace) -> None:
    """score one record"""
    record = json.loads(args.record)
    if not isinstance(record, dict):
        raise ValueError("The record must be a JSON object.")
    spark = _create_session(args)
    print(json.dumps(load_model(spark, args.model).score_one(spark, record), indent=2))


def _examples(args: argparse.Namespace) -> None:
    """write an example file with one record per class"""
    print(export_examples(_create_session(args), args.data, args.model, args.out))


def _replay(args: argparse.Namespace) -> None:
    """try out a model on the cases of example files"""
    spark = _create_session(args)
    replay(read_examples(spark, args.examples), load_model(spark, args.model)).show()


def _info(args: argparse.Namespace) -> None:
    """show a model's name, test macro-F1 and classes"""
    print(json.dumps(load_model(_create_session(args), args.model).info, indent=2))


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _settings(spark: SparkSession, path: str) -> TrainingSettings:
    files.require_exists(spark, path, "the settings")
    return TrainingSettings.from_mapping(
        tomllib.loads(files.read_bytes(spark, path).decode())
    )


def _name_and_value(setting: str) -> tuple[str, str]:
    key, separator, value = setting.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{setting}' is not of the form NAME=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit scoring on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_name_and_value,
        metavar="NAME=VALUE",
    )
    parser.add_argument("--log-file", help="log to this file instead of the terminal")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument("--out", help="the folder for what the job writes")
    run_parser.add_argument("--model", help=_MODEL_HELP)
    run_parser.add_argument("--config", help=_CONFIG_HELP)
    run_parser.add_argument(
        "--result",
        help=f"write the result instead of showing its start: {_RECORDS_HELP}",
    )

    train_parser = add_command("train", _train)
    train_parser.add_argument("--config", help=_CONFIG_HELP)
    train_parser.add_argument(
        "--label", help="the column that holds the class, if not Credit_Score"
    )

    score_parser = add_command("score", _score)
    predict_parser = add_command("predict", _predict)
    predict_parser.add_argument("record", help="a JSON object keyed by input headers")
    examples_parser = add_command("examples", _examples)
    replay_parser = add_command("replay", _replay)
    replay_parser.add_argument(
        "examples", help="where the command 'examples' wrote, or any JSON files"
    )
    info_parser = add_command("info", _info)

    for subparser in (train_parser, score_parser, examples_parser):
        subparser.add_argument("--data", required=True, help=_RECORDS_HELP)
        subparser.add_argument("--out", required=True, help="where to write")
    for subparser in (
        score_parser,
        predict_parser,
        examples_parser,
        replay_parser,
        info_parser,
    ):
        subparser.add_argument("--model", required=True, help=_MODEL_HELP)
    for subparser in (train_parser, score_parser):
        subparser.add_argument(
            "--single-line",
            action="store_true",
            help="no CSV value holds a line break, which saves the pass that checks for them",
        )
    return parser
