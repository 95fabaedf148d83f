"""Join all offices' features into one wide row per parcel and apply the labelling rules.

A handle's features are the same for every row of the parcel list that references it. They are therefore
computed once per handle, along with ``n_listed``, the number of such rows. Most reports use that
table directly; only results with one row per listing are joined back to the parcel list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.rules import first_matching_rule, vacancy_status
from lotline.operators.frames import with_columns_no_pushdown
from lotline.operators.keyed import skew_safe_join
from lotline.operators.linkage import (
    FeatureSource,
    combine_sources,
    condensed,
    join_feature_sources,
)
from lotline.plans import offices
from lotline.policy import AS_OF_2019, Policy, RuleSet
from lotline.sources.tables import Source, Tables, read_tables

# Features derived from each table, in output order. Downstream consumers rely on these exact
# names, including the misspelled VacantSurvery.
FEATURES_BY_TABLE = {
    "assessments": dict.fromkeys(
        ("BldgVac", "Church", "AsrVacLot", "AsrVacBld", "AsrTrade", "Rmv"), "boolean"
    ),
    "buildings": {"ComCategory": "string", "BldgCom": "boolean", "BldgRes": "boolean"},
    "condemnations": {"Condemn": "boolean", "CndStatus": "string", "CndType": "string"},
    "land_bank": {"LRA_Usage": "string", "LRA_Inventory": "boolean"},
    "maintained": {"ForestryType": "string"},
    "surveys": {"VacantSurvery": "boolean"},
    "tax_bills": {"Txyear": "int", "Txbalance": "double", "TaxDelinq": "int"},
    "permits": dict.fromkeys(("PrmDemo", "PrmBldg", "PrmOcc"), "boolean"),
    "services": dict.fromkeys(
        ("BoardUp", "ForServCnt", "VacReg", "VacPnlty"), "bigint"
    ),
}
FEATURES = {
    name: data_type
    for features in FEATURES_BY_TABLE.values()
    for name, data_type in features.items()
}

ALL_TABLES = ("parcels", *FEATURES_BY_TABLE, "service_codes")

# Defaults for flags and counts when an office has no record of a parcel. All other features stay null.
_DEFAULTS_BY_TYPE = {"boolean": "false", "bigint": "0"}


def register_feature_sources(tables: Tables, policy: Policy) -> list[FeatureSource]:
    """Return the feature sources for the parcel list and the undated registers present in ``tables``."""
    builders = {
        "parcels": offices.listing,
        "assessments": lambda df: offices.assessor_feature_source(df, policy),
        "buildings": offices.building_lists,
        "condemnations": offices.inspections,
        "land_bank": offices.land_inventory,
        "maintained": offices.upkeep_list,
    }
    return [build(tables[name]) for name, build in builders.items() if name in tables]


def ledger_feature_sources(tables: Tables, policy: Policy) -> list[FeatureSource]:
    """Return the feature sources for the dated ledgers present in ``tables``."""
    builders = {
        "surveys": offices.survey_findings,
        "tax_bills": offices.tax_arrears,
        "permits": offices.permit_registers,
        "services": lambda df, policy: offices.service_feature_source(
            df, tables["service_codes"], policy
        ),
    }
    return [
        build(tables[name], policy)
        for name, build in builders.items()
        if name in tables
    ]


def build_handle_features(
    tables: Tables, policy: Policy, extra_sources: Sequence[FeatureSource] = ()
) -> DataFrame:
    """Build one row per distinct listed handle, with its features and their underlying aggregates.

    An office missing from ``tables`` is treated as having no records. ``extra_sources`` adds further feature sources.

    Registers and ledgers are aggregated separately. The registers have string columns, which force a sort-based
    aggregation; the much larger ledgers are purely numeric and so get the faster hash aggregation.
    """
    source_groups = (
        [*register_feature_sources(tables, policy), *extra_sources],
        list(map(condensed, ledger_feature_sources(tables, policy))),
    )
    joined = join_feature_sources(
        *(combine_sources(group) for group in source_groups if group)
    )
    return fill_defaults(joined.where("n_listed > 0"))


def fill_defaults(features: DataFrame) -> DataFrame:
    """Fill every missing or null feature with its default."""
    return override_features(
        features,
        **{name: name if name in features.columns else "NULL" for name in FEATURES},
    )


def override_features(features: DataFrame, **values: str) -> DataFrame:
    """Set features to the given SQL expressions, falling back to their defaults on null."""
    passthrough_columns = [name for name in features.columns if name not in values]
    override_exprs = [
        f"coalesce({value}, {_default_expr(name)}) AS {name}"
        for name, value in values.items()
    ]
    return features.selectExpr(*passthrough_columns, *override_exprs)


def apply_label_rules(features: DataFrame, rules: RuleSet) -> DataFrame:
    """Filter out parks and rights of way, then add ``rule_no`` and ``VacStatus``."""
    included = features.where("NOT Rmv")
    return with_columns_no_pushdown(
        included, rule_no=first_matching_rule(rules), VacStatus=vacancy_status(rules)
    )


def build_labelled_handles(
    tables: Tables, policy: Policy, extra_sources: Sequence[FeatureSource] = ()
) -> DataFrame:
    return apply_label_rules(
        build_handle_features(tables, policy, extra_sources), policy.rules
    )


def join_to_listings(parcels: DataFrame, handles: DataFrame) -> DataFrame:
    """Inner join the parcel list to ``handles`` on ``Handle``."""
    return skew_safe_join(
        parcels.withColumnRenamed("handle", "Handle"), handles, "Handle"
    )


def parcel_features(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return every row of the parcel list with all offices' features, using defaults where an office has no record."""
    tables = read_tables(spark, source, *ALL_TABLES)
    return join_to_listings(
        tables["parcels"], build_handle_features(tables, policy)
    ).select("row_no", "Handle", *FEATURES)


def classify_vacancy(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return the status and first matching rule of every listed parcel, excluding parks and rights of way."""
    tables = read_tables(spark, source, *ALL_TABLES)
    labelled = join_to_listings(
        tables["parcels"], build_labelled_handles(tables, policy)
    )
    return labelled.select("row_no", "Handle", "rule_no", "VacStatus")


def _default_expr(feature: str) -> str:
    data_type = FEATURES[feature]
    return f"CAST({_DEFAULTS_BY_TYPE.get(data_type, 'NULL')} AS {data_type})"
