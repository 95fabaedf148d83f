"""Test that the single-pass sensitivity jobs match full reruns with modified tables or rules."""

from __future__ import annotations

from collections import Counter
from itertools import product

from lotline.definitions import build_sql_query
from lotline.plans import sensitivity
from lotline.plans.features import FEATURES_BY_TABLE
from lotline.policy import STANDARD_RULES, STATUSES, Rule
from tests.support.compare import assert_same_rows, load_duckdb, run_reference_sql


def query_labels_with_replacements(
    connection, replacements: dict[str, str]
) -> dict[int, tuple]:
    """Run the classification SQL with text replacements and map ``row_no`` to ``(Handle, rule_no, VacStatus)``."""
    query = build_sql_query("classify_vacancy")
    for old, new in replacements.items():
        assert old in query
        query = query.replace(old, new)
    return {row[0]: row[1:] for row in connection.sql(query).fetchall()}


def test_cutoff_sweep(spark, odd):
    connection, expected = load_duckdb(odd), []
    baseline = query_labels_with_replacements(connection, {})
    for cutoffs in product(
        (2014, 2016, 2018), (2015, 2017, 2019), (3, 5, 7), (1, 3, 5)
    ):
        permit_since, survey_since, building_years, lot_years = cutoffs
        replacements = {
            "issue_year >= 2016": f"issue_year >= {permit_since}",
            "survey_year >= 2017": f"survey_year >= {survey_since}",
            "vac_bldg_year > 2016": f"vac_bldg_year >= {survey_since}",
            "Building' AND TaxDelinq >= 5": f"Building' AND TaxDelinq >= {building_years}",
            "AsrVacLot AND TaxDelinq >= 3": f"AsrVacLot AND TaxDelinq >= {lot_years}",
        }
        labels = query_labels_with_replacements(connection, replacements)
        for status in STATUSES:
            baseline_statuses = [
                baseline[row_no][2]
                for row_no, label in labels.items()
                if label[2] == status
            ]
            expected.append(
                (
                    *cutoffs,
                    status,
                    len(baseline_statuses),
                    len(baseline_statuses) - baseline_statuses.count(status),
                )
            )
    assert_same_rows(sensitivity.cutoff_sweep(spark, odd), expected)


def test_cutoff_sweep_keeps_combinations_without_parcels(spark, empty):
    assert_same_rows(
        sensitivity.cutoff_sweep(spark, empty).select("n_rows", "n_changed"),
        [(0, 0)] * 405,
    )


def test_source_ablation(spark, odd):
    row_nos = [row[0] for row in run_reference_sql(odd, "parcel_features")]

    def query_statuses(*setup_statements: str) -> list[str]:
        status_by_row_no = {
            row[0]: row[3]
            for row in run_reference_sql(odd, "classify_vacancy", *setup_statements)
        }
        return [status_by_row_no.get(row_no, "Excluded") for row_no in row_nos]

    baseline = query_statuses()
    transition_counts = Counter(
        (table, *transition)
        for table in FEATURES_BY_TABLE
        for transition in zip(
            baseline, query_statuses(f"DELETE FROM {table}"), strict=True
        )
    )
    assert_same_rows(
        sensitivity.source_ablation(spark, odd),
        [(*transition, count) for transition, count in transition_counts.items()],
    )


def test_missing_value_impact(spark, odd):
    strict = query_labels_with_replacements(load_duckdb(odd), {})
    lenient = query_labels_with_replacements(
        load_duckdb(odd),
        {"count(descr) = count(*)": "true", "count(bill_year) = count(*)": "true"},
    )
    expected = [
        (row_no, handle, strict[row_no][2], status, rule_no)
        for row_no, (handle, rule_no, status) in lenient.items()
        if status != strict[row_no][2]
    ]
    assert expected
    assert_same_rows(sensitivity.missing_value_impact(spark, odd), expected)


def test_rule_set_comparison_accepts_custom_rule_sets(spark, odd):
    fallback_rule = Rule(99, "Possible Building", "Condemn")
    changed = sensitivity.rule_set_comparison(
        spark, odd, (*STANDARD_RULES, fallback_rule), STANDARD_RULES
    )
    assert_same_rows(
        changed.drop("row_no", "Handle").distinct(),
        [(99, "Possible Building", None, "Not Vacant")],
    )
