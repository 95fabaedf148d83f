"""Data quality checks on the source tables: invalid rows, unmatched keys and conflicting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from lotline import codes, storage
from lotline.functions.keys import has_handle_format, reset_owner_code
from lotline.functions.lookups import is_in
from lotline.operators.frames import (
    with_columns_no_pushdown,
    named_columns,
    union_by_name,
)
from lotline.operators.linkage import combine_sources
from lotline.plans import offices
from lotline.plans.features import ALL_TABLES, FEATURES_BY_TABLE
from lotline.plans.records import (
    available_land,
    commercial_buildings,
    with_service_descriptions,
    handle_column,
    issue_time,
)
from lotline.policy import AS_OF_2019, Policy
from lotline.session import map_concurrently
from lotline.sinks.files import write_parquet
from lotline.sources.tables import Source, Tables, read_tables

_KEYED_TABLES = ("parcels", *FEATURES_BY_TABLE)
_DATE_COLUMNS = {
    "surveys": "survey_year",
    "tax_bills": "bill_year",
    "services": "serviced_at",
}


def validate_rows(tables: Tables, table_name: str) -> DataFrame:
    """Return a table with a ``verdict`` column holding each row's first failed check, or ``ok``."""
    df = tables[table_name].withColumn("_handle", handle_column(tables[table_name]))
    handle = col("_handle")
    verdict = when(handle.isNull(), "null_key")
    verdict = verdict.when(
        ~(has_handle_format(handle) & handle.startswith("1")), "malformed_key"
    )
    if table_name in _DATE_COLUMNS:
        verdict = verdict.when(isnull(_DATE_COLUMNS[table_name]), "no_date")
    if table_name == "permits":
        df = with_columns_no_pushdown(df, issued_at=issue_time())
        verdict = verdict.when(isnull("issued_at"), "no_date")
    if table_name == "services":
        df = with_service_descriptions(df, tables["service_codes"])
        verdict = verdict.when(isnull("descr"), "unknown_service")
    return with_columns_no_pushdown(df, verdict=verdict.otherwise("ok")).select(
        *tables[table_name].columns, "verdict"
    )


def source_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate every row's key, date and service code, and count rows by table and ``verdict``.

    Invalid rows are written with all their columns to ``output/quarantine/<table>``. Counts are derived from
    the quarantined rows and each table's row count, so each table is scanned only once.
    """
    tables = read_tables(spark, source, *ALL_TABLES)
    output = output or storage.new_folder_path(spark, "validation")

    def quarantine_and_count(table_name: str) -> DataFrame:
        invalid_rows = write_parquet(
            validate_rows(tables, table_name).where("verdict <> 'ok'"),
            f"{output}/quarantine/{table_name}",
        )
        # Count every row as 'ok', then for each quarantined row subtract 1 from 'ok' and add 1 to its verdict.
        counts = [
            tables[table_name].selectExpr("'ok' AS verdict", "count(*) AS n_rows"),
            invalid_rows.selectExpr(
                "stack(2, 'ok', -1, verdict, 1) AS (verdict, n_rows)"
            ),
        ]
        return union_by_name(counts).withColumn("source_table", lit(table_name))

    return (
        union_by_name(
            map_concurrently(spark, quarantine_and_count, _KEYED_TABLES).values()
        )
        .groupBy("source_table", "verdict")
        .agg(*named_columns(n_rows="sum(n_rows)"))
        .where("n_rows > 0")
    )


def source_link_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many rows of each source table match the parcel list, and the share of its handles they cover."""
    tables = read_tables(spark, source, *_KEYED_TABLES)
    per_handle = (
        union_by_name(
            df.select(lit(name).alias("source_table"), handle_column(df))
            for name, df in tables.items()
        )
        .groupBy("Handle")
        .agg(
            *named_columns(
                **{name: f"count_if(source_table = '{name}')" for name in tables}
            )
        )
        .selectExpr("*", "Handle IS NOT NULL AND parcels > 0 AS linked")
        .selectExpr("*", "Handle IS NOT NULL AND NOT linked AS orphan")
    )
    rate_structs = ", ".join(
        f"""named_struct(
            'source_table', '{name}',
            'n_rows', coalesce(sum({name}), 0),
            'n_null', coalesce(sum({name}) FILTER (WHERE Handle IS NULL), 0),
            'n_linked', coalesce(sum({name}) FILTER (WHERE linked), 0),
            'n_orphan', coalesce(sum({name}) FILTER (WHERE orphan), 0),
            'n_orphan_keys', count_if(orphan AND {name} > 0),
            'coverage', try_divide(count_if(linked AND {name} > 0), count_if(linked)))"""
        for name in FEATURES_BY_TABLE
    )
    return per_handle.selectExpr(f"array({rate_structs}) AS rates").selectExpr(
        "inline(rates)"
    )


def owner_code_gaps(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Report the features that parcels with a non-zero owner code miss because derived handles always use code 0."""
    tables = read_tables(spark, source, "parcels", "buildings", "tax_bills", "permits")
    feature_source = combine_sources(
        [
            offices.listing(tables["parcels"]),
            offices.building_lists(tables["buildings"]),
            offices.tax_arrears(tables["tax_bills"], policy),
            offices.permit_registers(
                tables["permits"].where("permit_kind = 'demolition'"), policy
            ),
        ]
    )
    base_features = feature_source.tally(col("Handle").alias("base_handle")).select(
        "*", *named_columns(**feature_source.features)
    )
    handle = col("handle")
    owner_coded_handles = (
        tables["parcels"]
        .where(has_handle_format(handle) & (handle != reset_owner_code(handle)))
        .select(*named_columns(Handle=handle, base_handle=reset_owner_code(handle)))
        .distinct()
    )
    return owner_coded_handles.join(base_features, "base_handle", "left").selectExpr(
        "Handle",
        "base_handle",
        "coalesce(n_listed > 0, false) AS base_listed",
        "coalesce(BldgCom OR BldgRes, false) AS has_building",
        "Txbalance",
        "coalesce(PrmDemo, false) AS PrmDemo",
    )


def duplicate_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find handles with conflicting records in one table, which makes their features depend on export order."""
    tables = read_tables(
        spark,
        source,
        "assessments",
        "buildings",
        "condemnations",
        "land_bank",
        "maintained",
    )
    comparisons = {
        "assessments": (
            tables["assessments"],
            "vac_bldg_year",
            "asr_class_code",
            "asr_land_use1",
            "cda_land_use1",
        ),
        "buildings": (commercial_buildings(tables["buildings"]), "bldg_category"),
        "condemnations": (tables["condemnations"], "status_code", "inspect_type"),
        "land_bank": (available_land(tables["land_bank"]), "parcel_usage"),
        "maintained": (tables["maintained"], "property_type"),
    }
    version_aggs = named_columns(
        n_rows="count(*)", first_no="min(row_no)", last_no="max(row_no)"
    )
    versions = union_by_name(
        df.groupBy(lit(name).alias("source_table"), handle_column(df), *value_cols)
        .agg(*version_aggs)
        .drop(*value_cols)
        for name, (df, *value_cols) in comparisons.items()
    )
    return (
        versions.where("Handle IS NOT NULL")
        .groupBy("source_table", "Handle")
        .agg(
            *named_columns(
                n_rows="sum(n_rows)",
                n_versions="count(*)",
                first_row_no="min(first_no)",
                last_differs="max_by(first_no, last_no) <> min(first_no)",
            )
        )
        .where("n_versions > 1")
    )


def unknown_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Report codes that are missing from the lookup tables, with their row and handle counts."""
    tables = read_tables(
        spark, source, "buildings", "condemnations", "services", "service_codes"
    )

    def filter_unknown(
        df: DataFrame, field: str, known_codes: dict[str, str]
    ) -> tuple[str, DataFrame]:
        return field, df.where(f"NOT {is_in(field, known_codes)}")

    unknown_by_field = [
        filter_unknown(
            commercial_buildings(tables["buildings"]),
            "bldg_category",
            codes.COMMERCIAL_CATEGORIES,
        ),
        filter_unknown(
            tables["condemnations"], "status_code", codes.CONDEMNATION_STATUSES
        ),
        filter_unknown(
            tables["condemnations"], "inspect_type", codes.CONDEMNATION_TYPES
        ),
        (
            "serv_type",
            with_service_descriptions(
                tables["services"], tables["service_codes"]
            ).where("descr IS NULL"),
        ),
    ]
    return (
        union_by_name(
            df.select(
                *named_columns(field_name=lit(field), raw_code=f"string({field})"),
                handle_column(df),
            )
            for field, df in unknown_by_field
        )
        .groupBy("field_name", "raw_code")
        .agg(*named_columns(n_rows="count(*)", n_handles="count(DISTINCT Handle)"))
    )
