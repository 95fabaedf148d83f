"""Agreement and reliability of the sources, each treated as a binary vacancy signal.

Both jobs first count the parcels per combination of signals. This single pass over the data yields
at most 64 rows, which are sufficient to compute all the statistics.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotline.plans.features import build_handle_features
from lotline.policy import AS_OF_2019, Policy
from lotline.sources.tables import Source, read_tables

SIGNALS = {
    "assessor": "AsrVacLot OR AsrVacBld",
    "condemned": "Condemn",
    "land_bank": "LRA_Inventory",
    "maintained": "ForestryType IN ('Vacant Building', 'Vacant Lot')",
    "survey": "VacantSurvery",
    "tax": "TaxDelinq >= 3",
}

_SIGNAL_TABLES = (
    "parcels",
    "assessments",
    "condemnations",
    "land_bank",
    "maintained",
    "surveys",
    "tax_bills",
)

# Cohen's kappa of a 2x2 contingency table. The divisor is 0 exactly when chance agreement is 1.
_COHENS_KAPPA = """try_divide(
    2 * (double(n_both) * n_neither - double(n_only_a) * n_only_b),
    double(n_both + n_only_a) * (n_only_a + n_neither) + double(n_both + n_only_b) * (n_only_b + n_neither))"""


def count_signal_patterns(
    spark: SparkSession, source: Source, policy: Policy
) -> DataFrame:
    """Return the ``count`` of distinct listed handles, excluding parks, for each combination of signals."""
    parcels = build_handle_features(read_tables(spark, source, *_SIGNAL_TABLES), policy)
    signal_exprs = [
        f"coalesce({condition}, false) AS {name}" for name, condition in SIGNALS.items()
    ]
    return (
        parcels.where("Handle IS NOT NULL AND NOT Rmv")
        .selectExpr(*signal_exprs)
        .groupBy(*SIGNALS)
        .count()
    )


def source_agreement(
    spark: SparkSession, source: Source, policy: Policy = AS_OF_2019
) -> DataFrame:
    """Compute the contingency table of parcel counts and Cohen's kappa for each of the 15 signal pairs."""

    def count_parcels_where(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    pair_structs_sql = ", ".join(
        f"""named_struct(
            'signal_a', '{a}',
            'signal_b', '{b}',
            'n_both', {count_parcels_where(f"{a} AND {b}")},
            'n_only_a', {count_parcels_where(f"{a} AND NOT {b}")},
            'n_only_b', {count_parcels_where(f"{b} AND NOT {a}")},
            'n_neither', {count_parcels_where(f"NOT ({a} OR {b})")})"""
        for a, b in combinations(sorted(SIGNALS), 2)
    )
    contingency_tables = count_signal_patterns(spark, source, policy).selectExpr(
        f"array({pair_structs_sql}) AS pairs"
    )
    return contingency_tables.selectExpr("inline(pairs)").selectExpr(
        "*", f"{_COHENS_KAPPA} AS kappa"
    )


def source_reliability(
    spark: SparkSession,
    source: Source,
    iterations: int = 50,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Estimate the vacancy prevalence and each signal's true and false positive rates.

    No ground truth is needed: vacancy is a latent class and the signals are conditionally independent.
    The model is fitted by expectation-maximization (Dawid and Skene, 1979) with add-one smoothing.
    """
    pattern_rows = sorted(count_signal_patterns(spark, source, policy).collect())
    matrix = np.array(pattern_rows, float).reshape(-1, len(SIGNALS) + 1)
    patterns, counts = matrix[:, :-1], matrix[:, -1]

    def pattern_likelihoods(rates: np.ndarray) -> np.ndarray:
        return np.where(patterns, rates, 1 - rates).prod(axis=1)

    def estimate_rates(weights: np.ndarray) -> np.ndarray:
        return (weights @ patterns + 1) / (weights.sum() + 2)

    prevalence = 0.2
    tpr = np.full(len(SIGNALS), 0.7)
    fpr = np.full(len(SIGNALS), 0.1)
    for _ in range(iterations):
        joint_vacant = prevalence * pattern_likelihoods(tpr)
        joint_not_vacant = (1 - prevalence) * pattern_likelihoods(fpr)
        expected_vacant = counts * joint_vacant / (joint_vacant + joint_not_vacant)
        tpr = estimate_rates(expected_vacant)
        fpr = estimate_rates(counts - expected_vacant)
        prevalence = (expected_vacant.sum() + 1) / (counts.sum() + 2)

    estimates = {
        "signal_name": list(SIGNALS),
        "hit_rate": tpr,
        "false_rate": fpr,
        "prevalence": [prevalence] * len(SIGNALS),
    }
    return spark.createDataFrame(pa.table(estimates))
