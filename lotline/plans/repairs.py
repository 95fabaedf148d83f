"""Suggest corrections for orphan handles (those that match no parcel) and report the impact of applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, regexp_replace, trim

from lotline import storage
from lotline.operators.frames import named_columns, union_by_name
from lotline.operators.near_keys import nearest_keys
from lotline.plans.features import ALL_TABLES, build_labelled_handles
from lotline.policy import AS_OF_2019, EXCLUDED, Policy
from lotline.sources.tables import Source, Tables, read_tables

# Tables whose handles are entered manually as text.
_TEXT_HANDLE_TABLES = (
    "assessments",
    "condemnations",
    "land_bank",
    "surveys",
    "permits",
    "services",
)


def suggest_handle_repairs(tables: Tables) -> DataFrame:
    """Return each ``orphan`` handle with its row count and its closest match in the parcel list, if unique."""
    filtered_tables = {
        **tables,
        "permits": tables["permits"].where("permit_kind <> 'demolition'"),
    }
    handles = storage.checkpoint(
        union_by_name(
            filtered_tables[name].selectExpr("handle", f"{name == 'parcels'} AS listed")
            for name in ("parcels", *_TEXT_HANDLE_TABLES)
        )
        .where("handle IS NOT NULL")
        .groupBy("handle")
        .agg(*named_columns(listed="bool_or(listed)", n_rows="count(*)"))
    )
    orphans = handles.where("NOT listed").withColumn(
        "text", regexp_replace(trim("handle"), r"\.0\z", "")
    )
    nearest_matches = nearest_keys(
        orphans.select("text").distinct(),
        handles.where("listed").selectExpr("handle AS key"),
    )
    return orphans.join(nearest_matches, "text", "left").selectExpr(
        "handle AS orphan",
        "n_rows",
        "distance",
        "coalesce(n_keys, 0) AS n_candidates",
        "if(n_keys = 1, least_key, NULL) AS suggested",
    )


def orphan_key_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match manually entered handles that are missing from the parcel list.

    Surrounding spaces and a trailing ``.0`` are stripped first. The closest listed handle within edit
    distance 1 is then suggested, unless there is a tie.
    """
    return suggest_handle_repairs(
        read_tables(spark, source, "parcels", *_TEXT_HANDLE_TABLES)
    )


def key_repair_impact(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return the listed handles whose status would change if every suggested correction were applied.

    This dry run shows the offices which corrections are worth making. The source tables are not modified.
    """
    tables = read_tables(spark, source, *ALL_TABLES)
    corrections = storage.materialize(
        suggest_handle_repairs(tables)
        .where("suggested IS NOT NULL")
        .selectExpr("orphan AS handle", "suggested"),
        "corrections",
    )
    repaired_tables = {
        name: tables[name]
        .join(corrections, "handle", "left")
        .withColumn("handle", coalesce("suggested", "handle"))
        for name in _TEXT_HANDLE_TABLES
    }

    def build_labels(input_tables: Tables, prefix: str) -> DataFrame:
        labelled = build_labelled_handles(input_tables, policy).where(
            "Handle IS NOT NULL"
        )
        return labelled.selectExpr(
            "Handle", f"rule_no AS {prefix}_rule", f"VacStatus AS {prefix}_status"
        )

    return (
        build_labels(tables, "old")
        .join(build_labels(tables | repaired_tables, "new"), "Handle", "full")
        .fillna(EXCLUDED, ["old_status", "new_status"])
        .where("old_status <> new_status")
    )
