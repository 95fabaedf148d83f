"""Tests for the command-line interface."""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import date

import pytest

from lotline import cli
from lotline.functions.projection import DEFAULT_CRS
from lotline.jobs import JOBS
from tests.support.compare import assert_same_rows


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name, settings: spark)


def test_every_job_has_help_and_no_password_option(capsys):
    parser = cli.build_parser()
    for arguments in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
    assert "--pass" not in capsys.readouterr().out


def test_year_defaults_to_current_year(spark, sample, tmp_path):
    cli.main(["tax_delinquency", "--input", sample, "--result", str(tmp_path)])
    years = spark.read.parquet(f"{tmp_path}/tax_delinquency.parquet").selectExpr(
        "max(Txyear + TaxDelinq)"
    )
    assert years.first()[0] == date.today().year


def test_loads_rules_from_file(spark, sample, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([{"number": 42, "status": "Possible Building", "test": "Condemn"}])
    )
    cli.main(
        [
            "classify_vacancy",
            "--input",
            sample,
            "--result",
            str(tmp_path),
            "--rules",
            str(rules_path),
        ]
    )
    labels = (
        spark.read.parquet(f"{tmp_path}/classify_vacancy.parquet")
        .select("rule_no", "VacStatus")
        .distinct()
    )
    assert_same_rows(labels, [(42, "Possible Building"), (None, "Not Vacant")])


def test_job_parameters_become_options():
    arguments = "estimate_backfill --input a --output b --first-year 2015 --last-year 2018 --redo 2016 2017"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.first_year, options.last_year, options.redo) == (
        2015,
        2018,
        [2016, 2017],
    )


def test_spark_conf_can_be_overridden():
    options = cli.build_parser().parse_args(
        "permit_dates --input a --conf x=1 --conf y=a=b".split()
    )
    assert dict(options.conf) == {"x": "1", "y": "a=b"}


def test_rule_set_comparison_uses_given_rules_as_baseline(spark, sample, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([{"number": 42, "status": "Possible Building", "test": "Condemn"}])
    )
    cli.main(
        [
            "rule_set_comparison",
            "--input",
            sample,
            "--result",
            str(tmp_path),
            "--rules",
            str(rules_path),
        ]
    )
    old_rules = (
        spark.read.parquet(f"{tmp_path}/rule_set_comparison.parquet")
        .select("old_rule")
        .distinct()
    )
    assert_same_rows(old_rules, [(42,), (None,)])


def test_csv_input_supports_alias_and_single_line_options(spark, tmp_path):
    (tmp_path / "Notices.csv").write_text(
        "handle,status_code,inspect_type\na,L,SG\na,B,CB\n"
    )
    options = ["--layout", "csv", "--single-line", "--alias", "Notices=condemnations"]
    cli.main(
        [
            "condemnation_status",
            "--input",
            str(tmp_path),
            "--result",
            str(tmp_path),
            *options,
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/condemnation_status.parquet"),
        [("a", True, "Lifted", "Sign")],
    )


def test_loads_crs_from_file(tmp_path):
    (tmp_path / "system.json").write_text(json.dumps(asdict(DEFAULT_CRS)))
    arguments = f"import_planar_parcels --input a --output b --source-system {tmp_path}/system.json"
    assert (
        cli.build_parser().parse_args(arguments.split()).source_system.to_degrees()
        == DEFAULT_CRS.to_degrees()
    )
