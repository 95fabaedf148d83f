"""Ownership analysis for vacant parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, desc, expr, row_number

from lotline import storage
from lotline.functions.numbers import sum_money
from lotline.functions.rules import IS_VACANT
from lotline.functions.text import clean_name
from lotline.operators.components import connected_components
from lotline.operators.frames import with_columns_no_pushdown, named_columns
from lotline.operators.keyed import skew_safe_join, first_by_aggs
from lotline.operators.linkage import FeatureSource
from lotline.plans.features import ALL_TABLES, build_labelled_handles
from lotline.plans.reports import VACANT_ARREARS
from lotline.policy import AS_OF_2019, Policy
from lotline.sources.tables import Source, read_tables


def owner_feature_source(assessments: DataFrame) -> FeatureSource:
    """Build a feature source for the owner name and mailing address on each parcel's first assessment."""
    owner_cols = ("owner_name", "owner_addr")
    owner_records = assessments.selectExpr(
        "handle AS Handle", "row_no AS ownership_no", *owner_cols
    )
    return FeatureSource(owner_records, first_by_aggs("ownership_no", *owner_cols))


def top_vacant_owners(
    spark: SparkSession, source: Source, top: int = 100, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return the ``top`` owners by vacant parcel count, with the tax owed on those parcels."""
    tables = read_tables(spark, source, *ALL_TABLES)
    sort_order = (desc("n_vacant"), asc("owner_key"))
    parcels = build_labelled_handles(
        tables, policy, [owner_feature_source(tables["assessments"])]
    ).where("Handle IS NOT NULL")
    top_owners = (
        with_columns_no_pushdown(parcels, owner_key=clean_name(col("owner_name")))
        .groupBy("owner_key")
        .agg(
            *named_columns(
                n_parcels="count(*)",
                n_vacant=f"count_if({IS_VACANT})",
                vacant_arrears=sum_money(expr(VACANT_ARREARS)),
            )
        )
        .where("owner_key IS NOT NULL AND n_vacant > 0")
        .orderBy(*sort_order)
        .limit(top)
    )
    # The unpartitioned window is safe because its input is already limited to the top rows.
    return top_owners.select(
        row_number().over(Window.orderBy(*sort_order)).alias("owner_rank"), "*"
    )


def owner_groups(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Group assessed parcels that are transitively linked by a shared owner name or mailing address.

    Runs connected components on a graph whose nodes are names and addresses and whose edges are distinct
    name-address pairs. An owner of a million parcels is therefore one edge, and no parcel self-join is needed.
    """
    tables = read_tables(spark, source, *ALL_TABLES)
    vacant = (
        build_labelled_handles(tables, policy)
        .where(IS_VACANT)
        .selectExpr("Handle", "true AS vacant")
    )
    parcel_owners = storage.checkpoint(
        owner_feature_source(tables["assessments"].where("handle IS NOT NULL"))
        .tally("Handle")
        .select(
            "Handle",
            *named_columns(
                name=clean_name(col("owner_name")),
                address=clean_name(col("owner_addr")),
            ),
        )
        .selectExpr(
            "Handle", "'name ' || name AS name", "'address ' || address AS address"
        )
        .join(vacant, "Handle", "left")
    )
    components = connected_components(
        parcel_owners.selectExpr("name AS a", "address AS b").dropna().distinct()
    )
    parcel_nodes = parcel_owners.selectExpr(
        "*", "coalesce(name, address, 'parcel ' || Handle) AS node"
    )
    members = storage.checkpoint(
        skew_safe_join(parcel_nodes, components, "node", "left").selectExpr(
            "Handle", "name", "vacant", "coalesce(component, node) AS component"
        )
    )
    group_aggs = named_columns(
        group_id="min(Handle)",
        n_parcels="count(*)",
        n_names="count(DISTINCT name)",
        n_vacant="count(vacant)",
    )
    groups = members.groupBy("component").agg(*group_aggs)
    return skew_safe_join(
        members.select("Handle", "component"), groups, "component"
    ).drop("component")
