"""Tests for the classification rules and the output files and tables of the vacancy estimate."""

from __future__ import annotations

import csv
import json
from datetime import date

import pytest
from lotline.plans.features import (
    FEATURES,
    classify_vacancy,
    fill_defaults,
    apply_label_rules,
)
from lotline.policy import STANDARD_RULES, Policy, rules_from_json
from lotline.sources.tables import to_ddl
from tests.support.city import SERVICE_CODES, write_tables

NEGLECTED_PARCEL_FIELDS = {"ForestryType": "Vacant Building", "TaxDelinq": 5}

# Each case is (flags set to true, other feature values, expected rule number).
RULE_EXAMPLES = [
    ("LRA_Inventory BldgRes", {}, 1),
    ("VacantSurvery", {}, 2),
    ("VacantSurvery PrmBldg", {}, 2),
    ("Condemn", {**NEGLECTED_PARCEL_FIELDS, "BoardUp": 1}, 3),
    ("", NEGLECTED_PARCEL_FIELDS, 4),
    ("", {"BoardUp": 1}, 5),
    ("LRA_Inventory", {"BoardUp": 1}, 5),
    ("", {"VacReg": 1}, 6),
    ("", {"VacPnlty": 1}, 6),
    ("LRA_Inventory", {}, 7),
    ("LRA_Inventory BldgRes PrmDemo", {}, 8),
    ("BldgVac PrmDemo", {}, 9),
    ("AsrVacLot", {"ForServCnt": 1}, 10),
    ("AsrVacLot", {"TaxDelinq": 3}, 11),
    ("AsrTrade", {"ForServCnt": 1}, 12),
    ("VacantSurvery PrmDemo", {}, 13),
    ("AsrVacLot", {"TaxDelinq": 2}, 14),
    ("AsrVacLot Church", {}, 14),
    ("", {**NEGLECTED_PARCEL_FIELDS, "TaxDelinq": 4}, None),
    ("", {**NEGLECTED_PARCEL_FIELDS, "TaxDelinq": None}, None),
    ("VacantSurvery PrmOcc", {}, None),
    ("AsrVacLot PrmBldg", {}, None),
    ("AsrTrade BldgCom", {"ForServCnt": 1}, None),
    ("PrmDemo", {}, None),
]


def test_applies_first_matching_rule(spark):
    rows = [
        {"witness": case_id, **dict.fromkeys(flags.split(), True), **values}
        for case_id, (flags, values, _) in enumerate(RULE_EXAMPLES)
    ]
    features = fill_defaults(
        spark.createDataFrame(rows, to_ddl({"witness": "int", **FEATURES}))
    )
    labelled = apply_label_rules(features, STANDARD_RULES).orderBy("witness").collect()
    assert [row.rule_no for row in labelled] == [
        rule_no for *_, rule_no in RULE_EXAMPLES
    ]


@pytest.mark.parametrize(
    ("policy", "rule_nos"),
    [
        (Policy(2019), [14, None, None]),
        (Policy(2020, survey_since=2016, lenient=True), [11, 5, 2]),
        (Policy(2019, permit_since=2015), [None, None, None]),
    ],
)
def test_policy_settings_change_labels(spark, tmp_path, policy, rule_nos):
    tables = {
        "parcels": [(1, "10001000010"), (2, "boarded"), (3, "surveyed")],
        "assessments": [(1, "10001000010", None, None, 1010)],
        "tax_bills": [(1.0, 10, 50.0, 2017)],
        "permits": [("building", "10001000010", None, None, "12/31/2015 23:59:59")],
        "services": [(1, "boarded", 2), (2, "boarded", 99)],
        "service_codes": SERVICE_CODES,
        "surveys": [("surveyed", 2016)],
    }
    labelled = (
        classify_vacancy(spark, write_tables(tmp_path, tables), policy)
        .orderBy("row_no")
        .collect()
    )
    assert [row.rule_no for row in labelled] == rule_nos


def test_policy_defaults_to_current_year():
    assert Policy().as_of_year == date.today().year


@pytest.mark.parametrize(
    "entries",
    [
        [],
        [{"number": 1, "status": "Haunted", "test": "Condemn"}],
        [{"number": 1, "status": "Vacant Lot", "test": "Condemn"}] * 2,
    ],
)
def test_rejects_invalid_rule_sets(entries):
    with pytest.raises(ValueError):
        rules_from_json(json.dumps(entries))
