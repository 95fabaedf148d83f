"""Tests for quarantining invalid rows and for the impact of correcting handles."""

from __future__ import annotations

from lotline.definitions import build_sql_query
from lotline.plans.quality import source_validation
from lotline.plans.repairs import key_repair_impact
from lotline.sources.tables import read_table
from tests.support.compare import assert_same_rows, run_reference_sql


def test_quarantine_contains_full_invalid_rows_from_latest_run_only(
    spark, sample, odd, tmp_path
):
    for input_dir in (sample, odd):
        source_validation(spark, input_dir, str(tmp_path))
    counts = run_reference_sql(odd, "source_validation")
    for name in ("parcels", "permits", "services"):
        quarantined = spark.read.parquet(f"{tmp_path}/quarantine/{name}")
        expected = [
            (verdict, count)
            for table, verdict, count in counts
            if table == name and verdict != "ok"
        ]
        assert_same_rows(quarantined.groupBy("verdict").count(), expected)
        assert (
            quarantined.drop("verdict")
            .exceptAll(read_table(spark, odd, name))
            .isEmpty()
        )


def test_repair_impact_matches_rerun_on_corrected_tables(spark, odd):
    corrections = [
        f"CREATE TABLE fixes AS FROM ({build_sql_query('orphan_key_matches')}) WHERE suggested IS NOT NULL",
        *(
            f"UPDATE {table} SET handle = suggested FROM fixes WHERE handle = orphan"
            for table in (
                "assessments",
                "condemnations",
                "land_bank",
                "surveys",
                "permits",
                "services",
            )
        ),
    ]
    old_labels, new_labels = (
        {
            row[1]: row[2:]
            for row in run_reference_sql(odd, "classify_vacancy", *setup_sql)
        }
        for setup_sql in ([], corrections)
    )
    excluded_label = (None, "Excluded")
    comparison_rows = [
        (
            handle,
            *old_labels.get(handle, excluded_label),
            *new_labels.get(handle, excluded_label),
        )
        for handle in old_labels | new_labels
    ]
    expected = [row for row in comparison_rows if row[2] != row[4]]
    assert expected
    assert_same_rows(key_repair_impact(spark, odd), expected)
