"""Sensitivity analysis of the vacancy labels with respect to rules, cutoffs and source tables.

Each job joins the source tables once. Variants are then evaluated on the joined row within the
task, so adding variants does not add scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.lookups import array_literal, literal
from lotline.functions.rules import first_matching_rule, vacancy_status
from lotline.operators.frames import with_columns_no_pushdown, named_columns
from lotline.plans import offices
from lotline.plans.features import (
    ALL_TABLES,
    FEATURES_BY_TABLE,
    build_handle_features,
    build_labelled_handles,
    override_features,
    join_to_listings,
)
from lotline.policy import (
    AS_OF_2019,
    EXCLUDED,
    STATUSES,
    WRITTEN_CRITERIA_RULES,
    Policy,
    RuleSet,
    standard_rules,
)
from lotline.sources.tables import Source, read_tables


@dataclass(frozen=True)
class ParameterGrid:
    """Candidate values for each parameter. Every combination is evaluated."""

    permit_since: Sequence[int] = (2014, 2016, 2018)
    survey_since: Sequence[int] = (2015, 2017, 2019)
    building_years: Sequence[int] = (3, 5, 7)
    lot_years: Sequence[int] = (1, 3, 5)


STANDARD_GRID = ParameterGrid()


def rule_coverage(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Count the listings where each rule matches, matches first, is the only match, or is blocked by a permit."""
    rules = policy.rules
    labelled = build_labelled_handles(read_tables(spark, source, *ALL_TABLES), policy)
    match_count_sql = " + ".join(f"if({rule.condition}, 1, 0)" for rule in rules)
    rule_structs_sql = ", ".join(
        f"named_struct('number', {rule.number}, 'status', {literal(rule.status)}, "
        f"'meets_test', {rule.test}, 'passes_guard', {rule.guard})"
        for rule in rules
    )
    rule_results = labelled.selectExpr(
        "*", f"{match_count_sql} AS n_holding"
    ).selectExpr(
        "n_listed", "rule_no", "n_holding", f"inline(array({rule_structs_sql}))"
    )
    rule_values_sql = ", ".join(
        f"({rule.number}, {literal(rule.status)})" for rule in rules
    )
    all_rules = spark.sql(f"VALUES {rule_values_sql} AS rules(number, status)")
    return (
        rule_results.where("meets_test")
        .unionByName(all_rules, allowMissingColumns=True)
        .groupBy(*named_columns(rule_no="number", VacStatus="status"))
        .agg(
            *named_columns(
                n_true=_count_listings_where("passes_guard"),
                n_won=_count_listings_where("rule_no = number"),
                n_only=_count_listings_where("passes_guard AND n_holding = 1"),
                n_blocked=_count_listings_where("NOT passes_guard"),
            )
        )
    )


def cutoff_sweep(
    spark: SparkSession,
    source: Source,
    grid: ParameterGrid = STANDARD_GRID,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Count listings per status under the standard rules for each parameter combination.

    ``n_changed`` is the number of those listings that have a different status under ``policy``.
    """
    loosest_policy = replace(
        policy,
        permit_since=min(policy.permit_since, *grid.permit_since),
        survey_since=min(policy.survey_since, *grid.survey_since),
    )
    features = build_handle_features(
        read_tables(spark, source, *ALL_TABLES), loosest_policy
    ).where("NOT Rmv")
    baseline = _apply_cutoff_years(features, policy.permit_since, policy.survey_since)
    settings = asdict(grid)
    variants = _expand_grid(
        _group_equivalent_handles(
            with_columns_no_pushdown(
                baseline, usual_status=vacancy_status(policy.rules)
            ),
            grid,
        ),
        **settings,
    )
    status_sql = vacancy_status(standard_rules("building_years", "lot_years"))
    relabelled = _apply_cutoff_years(
        variants, "permit_since", "survey_since"
    ).selectExpr(*settings, f"{status_sql} AS VacStatus", "usual_status", "n_listed")
    all_combinations = _expand_grid(
        spark.sql("SELECT 0L AS n_listed"), **settings, VacStatus=STATUSES
    )
    return (
        relabelled.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy(*settings, "VacStatus")
        .agg(
            *named_columns(
                n_rows="sum(n_listed)",
                n_changed=_count_listings_where("VacStatus <> usual_status"),
            )
        )
    )


def rule_set_comparison(
    spark: SparkSession,
    source: Source,
    old_rules: RuleSet | None = None,
    new_rules: RuleSet = WRITTEN_CRITERIA_RULES,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Return the listings that two rule sets label differently given the same features.

    ``old_rules`` defaults to ``policy.rules``.
    """
    old_rules = old_rules or policy.rules
    tables = read_tables(spark, source, *ALL_TABLES)
    comparison = with_columns_no_pushdown(
        build_handle_features(tables, policy).where("NOT Rmv"),
        old_rule=first_matching_rule(old_rules),
        old_status=vacancy_status(old_rules),
        new_rule=first_matching_rule(new_rules),
        new_status=vacancy_status(new_rules),
    )
    changed = join_to_listings(
        tables["parcels"], comparison.where("old_status <> new_status")
    )
    return changed.select(
        "row_no", "Handle", "old_rule", "old_status", "new_rule", "new_status"
    )


def source_ablation(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Count the listings per status transition when each source table in turn is treated as empty.

    Parks and rights of way get the status ``Excluded``, because omitting the assessments stops excluding them.
    """
    status_sql = f"if(Rmv, {literal(EXCLUDED)}, {vacancy_status(policy.rules)})"
    features = build_handle_features(read_tables(spark, source, *ALL_TABLES), policy)
    variants = _expand_grid(
        with_columns_no_pushdown(features, full_status=status_sql),
        omitted_table=list(FEATURES_BY_TABLE),
    )
    masked_features = {
        feature: f"if(omitted_table = '{table}', NULL, {feature})"
        for table, table_features in FEATURES_BY_TABLE.items()
        for feature in table_features
    }
    return (
        override_features(variants, **masked_features)
        .groupBy(
            "omitted_table", "full_status", *named_columns(reduced_status=status_sql)
        )
        .agg(*named_columns(n_rows="sum(n_listed)"))
    )


def missing_value_impact(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Return the listings whose status depends on strict vs. lenient handling of unknown service codes and undated bills."""
    strict_policy = replace(policy, lenient=False)
    lenient_policy = replace(policy, lenient=True)
    tables = read_tables(spark, source, *ALL_TABLES)
    lenient_features = override_features(
        build_labelled_handles(tables, strict_policy),
        **offices.tax_features(lenient_policy),
        **offices.service_features(lenient_policy),
    )
    comparison = with_columns_no_pushdown(
        lenient_features,
        lenient_status=vacancy_status(policy.rules),
        lenient_rule=first_matching_rule(policy.rules),
    )
    changed = join_to_listings(
        tables["parcels"], comparison.where("VacStatus <> lenient_status")
    )
    return changed.selectExpr(
        "row_no",
        "Handle",
        "VacStatus AS strict_status",
        "lenient_status",
        "lenient_rule",
    )


def _count_listings_where(condition: str) -> str:
    return f"sum(if({condition}, n_listed, 0))"


def _group_equivalent_handles(labelled_df: DataFrame, grid: ParameterGrid) -> DataFrame:
    """Aggregate handles that are equivalent under the standard rules for every grid combination into one row."""

    def floor_to_cutoff(column: str, cutoffs: Sequence[int]) -> str:
        return f"CASE {' '.join(f'WHEN {column} >= {cutoff} THEN {cutoff}' for cutoff in sorted(cutoffs)[::-1])} END"

    cutoffs_by_column = {
        "TaxDelinq": [*grid.building_years, *grid.lot_years],
        **dict.fromkeys(("vac_bldg_year", "last_survey_year"), grid.survey_since),
        **{
            f"last_{permit_type}_year": grid.permit_since
            for permit_type in offices.PERMIT_FLAGS.values()
        },
    }
    binned_columns = named_columns(
        ForestryType="if(ForestryType = 'Vacant Building', ForestryType, NULL)",
        **{
            count_column: f"least({count_column}, 1)"
            for count_column in FEATURES_BY_TABLE["services"]
        },
        **{
            column: floor_to_cutoff(column, cutoffs)
            for column, cutoffs in cutoffs_by_column.items()
        },
    )
    flags = (
        "LRA_Inventory",
        "BldgCom",
        "BldgRes",
        "Condemn",
        "AsrVacLot",
        "AsrTrade",
        "Church",
    )
    return labelled_df.groupBy("usual_status", *flags, *binned_columns).agg(
        *named_columns(n_listed="sum(n_listed)")
    )


def _expand_grid(df: DataFrame, **settings: Sequence[int | str]) -> DataFrame:
    """Explode each row into one row per combination of the values in ``settings``."""
    for name, values in settings.items():
        df = df.selectExpr("*", f"explode({array_literal(values)}) AS {name}")
    return df


def _apply_cutoff_years(
    features: DataFrame, permit_since: int | str, survey_since: int | str
) -> DataFrame:
    """Recompute the recency flags with later cutoff years, given as integers or column names."""
    return override_features(
        features,
        BldgVac=f"vac_bldg_year >= {survey_since}",
        VacantSurvery=f"last_survey_year >= {survey_since}",
        **{
            flag: f"last_{permit_type}_year >= {permit_since}"
            for flag, permit_type in offices.PERMIT_FLAGS.items()
        },
    )
