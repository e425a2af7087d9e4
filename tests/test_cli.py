"""Test the command-line interface. The scored records are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from riskframe import cli
from riskframe.schema import CLASSES, PREDICTION
from riskframe.sources.exports import write_records
from riskframe.sources.tables import read_table


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out.strip()

    return run_cli


def test_end_to_end_from_csv_export_to_scored_records(spark, run, tiny_dir, tmp_path):
    export_dir = tmp_path / "export"
    config_path = tmp_path / "settings.toml"
    input_csv = tmp_path / "new.csv"
    write_records(read_table(spark, tiny_dir, "credit_records"), str(export_dir))
    config_path.write_text(
        'baselines = ["forest"]\nn_folds = 2\n[forest]\nn_estimators = 5\n'
    )
    input_csv.write_text('Name,Age,Interest_Rate\n"B, A",2_5,33\n')

    train_summary = json.loads(
        run("train", "--data", export_dir, "--out", tmp_path, "--config", config_path)
    )
    model_args = ["--model", train_summary["saved_in"]]
    assert (
        json.loads(run("info", *model_args))["macro_f1"]
        == train_summary["results"]["forest"]["macro_f1"]
    )

    scored_dir = run(
        "score", *model_args, "--data", input_csv, "--out", tmp_path / "scored"
    )
    (row,) = csv.DictReader(
        next(Path(scored_dir).glob("*.csv")).read_text().splitlines()
    )
    prediction = json.loads(
        run("predict", *model_args, '{"Age": 25, "Interest_Rate": 33}')
    )
    assert list(row) == ["Name", "Age", "Interest_Rate", *PREDICTION]
    assert (row["Name"], float(row["confidence"])) == ("B, A", prediction["confidence"])

    examples_path = run(
        "examples", *model_args, "--data", export_dir, "--out", tmp_path / "examples"
    )
    assert tuple(json.loads(Path(examples_path).read_text())["cases"]) == CLASSES
    assert run("replay", *model_args, tmp_path / "examples").count("real_data") == len(
        CLASSES
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "nothing", "--data", "."], "no job 'nothing'"),
        (["info", "--model", "nowhere"], "Cannot find a model"),
        (["predict", "--model", ".", "[1]"], "JSON object"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, arguments, message):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert message in capsys.readouterr().err
