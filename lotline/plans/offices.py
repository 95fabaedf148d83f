"""Parcel feature definitions for each office's records.

Each office's features are defined once, as a ``FeatureSource``. The per-office tables, the wide feature
table, the yearly history and the streaming jobs are all aggregated from the same definitions.

When an office's records conflict, the first one in its export (the lowest ``row_no``) takes precedence,
even if it contains nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotline import codes
from lotline.functions.lookups import decode_label, is_in
from lotline.functions.numbers import sum_money
from lotline.operators.frames import named_columns
from lotline.operators.keyed import first_by_aggs
from lotline.operators.linkage import FeatureSource, get_bucket_columns
from lotline.plans.records import (
    available_land,
    dated_permits,
    with_service_descriptions,
    handle_column,
    unpaid_bills,
)
from lotline.policy import Policy

PERMIT_FLAGS = {"PrmDemo": "demolition", "PrmBldg": "building", "PrmOcc": "occupancy"}


def listing(parcels: DataFrame) -> FeatureSource:
    """Define ``n_listed``, the number of rows per handle in the parcels table."""
    facts = parcels.selectExpr(
        "handle AS Handle", "1 AS listed", *get_bucket_columns(parcels)
    )
    return FeatureSource(facts, {"n_listed": "count(listed)"})


def assessor_feature_source(assessments: DataFrame, policy: Policy) -> FeatureSource:
    """Define vacancy and land-use flags. ``Rmv`` marks parks and rights of way, which are never labelled."""
    value_cols = ("vac_bldg_year", "asr_class_code", "asr_land_use1", "cda_land_use1")
    facts = assessments.selectExpr(
        "handle AS Handle",
        "row_no AS assessment_no",
        *value_cols,
        *get_bucket_columns(assessments),
    )
    excluded_by_assessor = is_in("asr_land_use1", codes.EXCLUDED_ASSESSOR_USES)
    excluded_by_planning = is_in("cda_land_use1", codes.EXCLUDED_PLANNING_USES)
    features = {
        "BldgVac": f"vac_bldg_year >= {policy.survey_since}",
        "Church": is_in("asr_class_code", codes.CHURCH_CLASSES),
        "AsrVacLot": is_in("asr_land_use1", codes.VACANT_LOT_USES),
        "AsrVacBld": is_in("asr_land_use1", codes.VACANT_BUILDING_USES),
        "AsrTrade": is_in("asr_land_use1", codes.COMMERCIAL_USES),
        "Rmv": f"{excluded_by_assessor} OR {excluded_by_planning}",
    }
    return FeatureSource(facts, first_by_aggs("assessment_no", *value_cols), features)


def building_lists(buildings: DataFrame) -> FeatureSource:
    """Define commercial and residential building flags, and the category of the first commercial building."""
    facts = buildings.where("bldg_kind IN ('commercial', 'residential')").select(
        handle_column(buildings),
        "bldg_category",
        *get_bucket_columns(buildings),
        *named_columns(
            commercial_no="if(bldg_kind = 'commercial', row_no, NULL)",
            residential="bldg_kind = 'residential'",
        ),
    )
    aggs = {
        **first_by_aggs("commercial_no", "bldg_category"),
        "n_commercial": "count(commercial_no)",
        "n_residential": "count_if(residential)",
    }
    features = {
        "ComCategory": decode_label("bldg_category", codes.COMMERCIAL_CATEGORIES),
        "BldgCom": "n_commercial > 0",
        "BldgRes": "n_residential > 0",
    }
    return FeatureSource(facts, aggs, features)


def inspections(condemnations: DataFrame) -> FeatureSource:
    """Define condemnation features. Any notice counts as a condemnation, even a lifted one."""
    value_cols = ("status_code", "inspect_type")
    facts = condemnations.selectExpr(
        "handle AS Handle",
        "row_no AS notice_no",
        *value_cols,
        *get_bucket_columns(condemnations),
    )
    features = {
        "Condemn": "n_notices > 0",
        "CndStatus": decode_label("status_code", codes.CONDEMNATION_STATUSES),
        "CndType": decode_label("inspect_type", codes.CONDEMNATION_TYPES),
    }
    return FeatureSource(
        facts,
        {**first_by_aggs("notice_no", *value_cols), "n_notices": "count(notice_no)"},
        features,
    )


def land_inventory(land_bank: DataFrame) -> FeatureSource:
    """Define land bank features from offers only. A sale does not override an earlier or later offer."""
    offers = available_land(land_bank)
    facts = offers.selectExpr(
        "handle AS Handle",
        "row_no AS offer_no",
        "parcel_usage",
        *get_bucket_columns(land_bank),
    )
    aggs = {**first_by_aggs("offer_no", "parcel_usage"), "n_offers": "count(offer_no)"}
    return FeatureSource(
        facts, aggs, {"LRA_Usage": "parcel_usage", "LRA_Inventory": "n_offers > 0"}
    )


def upkeep_list(maintained: DataFrame) -> FeatureSource:
    """Define ``ForestryType``, the parcel's property type on the city's maintenance list."""
    key_cols = [handle_column(maintained), *get_bucket_columns(maintained)]
    facts = maintained.select(
        *key_cols, "property_type", *named_columns(upkeep_no="row_no")
    )
    return FeatureSource(
        facts,
        first_by_aggs("upkeep_no", "property_type"),
        {"ForestryType": "property_type"},
    )


# The four sources below date their facts with ``record_year``. Each aggregate has the same name as
# its input column, so partial aggregates can be merged by applying the same expressions again.


def survey_findings(surveys: DataFrame, policy: Policy) -> FeatureSource:
    """Define a flag for buildings surveyed as vacant since the cutoff year."""
    facts = surveys.where(f"survey_year >= {policy.survey_since}").selectExpr(
        "handle AS Handle",
        "survey_year AS record_year",
        "survey_year AS last_survey_year",
        *get_bucket_columns(surveys),
    )
    aggs = {"last_survey_year": "max(last_survey_year)"}
    return FeatureSource(facts, aggs, {"VacantSurvery": "last_survey_year IS NOT NULL"})


def tax_arrears(tax_bills: DataFrame, policy: Policy) -> FeatureSource:
    """Define the outstanding tax balance, the first unpaid year and the number of years delinquent."""
    facts = unpaid_bills(tax_bills).selectExpr(
        "Handle",
        "tax_bal",
        "bill_year AS record_year",
        "bill_year AS first_bill_year",
        "bill_year IS NULL AS has_undated_bill",
        *get_bucket_columns(tax_bills),
    )
    aggs = {
        "tax_bal": sum_money(col("tax_bal")),
        "first_bill_year": "min(first_bill_year)",
        "has_undated_bill": "bool_or(has_undated_bill)",
    }
    return FeatureSource(facts, aggs, tax_features(policy))


def tax_features(policy: Policy) -> dict[str, str]:
    first_year = _null_if_uncertain("has_undated_bill", "first_bill_year", policy)
    return {
        "Txyear": first_year,
        "Txbalance": "tax_bal",
        "TaxDelinq": f"{policy.as_of_year} - {first_year}",
    }


def permit_registers(permits: DataFrame, policy: Policy) -> FeatureSource:
    """Define one flag per permit kind, set if such a permit was issued since the cutoff year."""
    kinds = PERMIT_FLAGS.values()
    recent_permits = dated_permits(permits).where(
        f"year(issued_at) >= {policy.permit_since}"
    )
    facts = recent_permits.selectExpr(
        "Handle",
        "year(issued_at) AS record_year",
        *(
            f"if(permit_kind = '{kind}', year(issued_at), NULL) AS last_{kind}_year"
            for kind in kinds
        ),
        *get_bucket_columns(permits),
    )
    aggs = {f"last_{kind}_year": f"max(last_{kind}_year)" for kind in kinds}
    features = {
        flag: f"last_{kind}_year IS NOT NULL" for flag, kind in PERMIT_FLAGS.items()
    }
    return FeatureSource(facts, aggs, features)


def service_feature_source(
    services: DataFrame, service_codes: DataFrame, policy: Policy
) -> FeatureSource:
    """Define counts of the services billed to a parcel, by type. Ledger rows are not deduplicated."""
    count_conditions = {
        "n_board_ups": is_in("descr", [codes.BOARD_UP]),
        "n_registrations": is_in("descr", [codes.VACANCY_REGISTRATION]),
        "n_penalties": is_in("descr", [codes.VACANCY_PENALTY]),
        "n_upkeep": f"NOT {is_in('descr', codes.NON_MAINTENANCE_TYPES)}",
        "n_unknown_services": "descr IS NULL",
    }
    facts = with_service_descriptions(services, service_codes).selectExpr(
        "handle AS Handle",
        "year(serviced_at) AS record_year",
        *(
            f"int({condition}) AS {name}"
            for name, condition in count_conditions.items()
        ),
        *get_bucket_columns(services),
    )
    return FeatureSource(
        facts,
        {name: f"sum({name})" for name in count_conditions},
        service_features(policy),
    )


def service_features(policy: Policy) -> dict[str, str]:
    has_unknown = "n_unknown_services > 0"
    return {
        "BoardUp": _null_if_uncertain(has_unknown, "n_board_ups", policy),
        "ForServCnt": "n_upkeep",
        "VacReg": _null_if_uncertain(has_unknown, "n_registrations", policy),
        "VacPnlty": _null_if_uncertain(has_unknown, "n_penalties", policy),
    }


def _null_if_uncertain(is_uncertain: str, agg_col: str, policy: Policy) -> str:
    """Return SQL that nulls out an aggregate an incomplete record could have changed, unless the policy is lenient."""
    return agg_col if policy.lenient else f"if({is_uncertain}, NULL, {agg_col})"
