"""Spark ML models trained on the linked records."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotline import storage
from lotline.functions.rules import IS_VACANT_BUILDING, IS_VACANT_LOT
from lotline.operators.frames import named_columns
from lotline.plans.features import (
    ALL_TABLES,
    build_handle_features,
    build_labelled_handles,
)
from lotline.plans.reports import with_block_columns
from lotline.policy import AS_OF_2019, Policy
from lotline.sources.tables import Source, read_tables

# Input features of the vacancy model. Survey findings, the assessor's vacancy year and the status are excluded
# to avoid target leakage. Services and arrears use the raw aggregates, which incomplete records do not null out.
PREDICTORS = {
    "condemned": "Condemn",
    "notices": "log1p(n_notices)",
    "boarded_up": "CndStatus = 'Boarded Up'",
    "notice_resolved": "CndStatus IN ('Lifted', 'Rehab')",
    "on_offer": "LRA_Inventory",
    "kept_as_building": "ForestryType = 'Vacant Building'",
    "kept_as_lot": "ForestryType = 'Vacant Lot'",
    "assessed_vacant_building": "AsrVacBld",
    "assessed_vacant_lot": "AsrVacLot",
    "commercial": "BldgCom",
    "in_arrears": "Txbalance IS NOT NULL",
    "years_in_arrears": "greatest(0, least(10, as_of_year - coalesce(first_bill_year, as_of_year)))",
    "arrears": "log1p(least(coalesce(Txbalance, 0), 1e9))",
    "demolition_permit": "PrmDemo",
    "building_permit": "PrmBldg",
    "occupancy_permit": "PrmOcc",
    "board_ups": "log1p(n_board_ups)",
    "vacancy_fees": "log1p(n_registrations + n_penalties)",
    "upkeep": "log1p(n_upkeep)",
}

_SHARE_CONDITIONS = {
    "building_share": IS_VACANT_BUILDING,
    "lot_share": IS_VACANT_LOT,
    "arrears_share": "TaxDelinq >= 3",
    "permit_share": "PrmBldg",
}


def survey_vacancy_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Predict the probability that a survey finds each building vacant, using the other offices' records.

    Every fifth block is held out in full as the test set (``is_test``), to measure how the model
    generalizes to unsurveyed blocks. The model is saved to ``output/vacancy_model`` and reloaded
    from there for scoring.
    """
    features = build_handle_features(read_tables(spark, source, *ALL_TABLES), policy)
    buildings = storage.checkpoint(
        with_block_columns(features.where("NOT Rmv AND (BldgCom OR BldgRes)"))
        .selectExpr("*", f"bigint({policy.as_of_year}) AS as_of_year")
        .selectExpr(
            "Handle",
            "VacantSurvery AS surveyed_vacant",
            "int(block_no) % 5 = 0 AS is_test",
            *(
                f"coalesce(double({expr}), 0) AS {name}"
                for name, expr in PREDICTORS.items()
            ),
        )
    )
    model_path = f"{output or storage.new_folder_path(spark, 'model')}/vacancy_model"
    _save_model(_fit_vacancy_model(buildings.where("NOT is_test")), spark, model_path)
    return score_buildings(buildings, model_path).select(
        "Handle", "surveyed_vacant", "is_test", "score"
    )


def score_buildings(buildings: DataFrame, model_path: str) -> DataFrame:
    """Add a ``score`` column using a saved vacancy model. ``buildings`` must have the ``PREDICTORS`` columns."""
    scored = PipelineModel.load(model_path).transform(buildings)
    return (
        scored
        if "score" in scored.columns
        else scored.withColumn("score", vector_to_array("probability")[1])
    )


def _fit_vacancy_model(buildings: DataFrame) -> PipelineModel:
    train_df = buildings.selectExpr(*PREDICTORS, "double(surveyed_vacant) AS label")
    positive_rate = train_df.selectExpr("coalesce(avg(label), 0)").first()[0]
    if positive_rate in (0, 1):
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, double({positive_rate}) AS score FROM __THIS__"
                )
            ]
        )
    stages = [
        VectorAssembler(inputCols=list(PREDICTORS), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(train_df)


def _save_model(model: PipelineModel, spark: SparkSession, model_path: str) -> None:
    if not set(storage.list_names(spark, model_path)) <= {"metadata", "stages"}:
        raise FileExistsError(
            f"{model_path} holds files that are no earlier model, and will not be replaced"
        )
    model.write().overwrite().save(model_path)


def block_typology(
    spark: SparkSession,
    source: Source,
    n_types: int = 5,
    restarts: int = 2,
    policy: Policy = AS_OF_2019,
) -> DataFrame:
    """Cluster sub-blocks by their shares of vacant buildings, vacant lots, arrears and building permits.

    The tightest of ``restarts`` k-means runs is kept. Types are numbered from the least vacant.
    """
    parcels = with_block_columns(
        build_labelled_handles(read_tables(spark, source, *ALL_TABLES), policy)
    )
    share_aggs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in _SHARE_CONDITIONS.items()
    }
    sub_blocks = storage.checkpoint(
        parcels.groupBy("block_no", "sub_block")
        .agg(*named_columns(**share_aggs))
        .sortWithinPartitions("block_no", "sub_block")
    )
    if sub_blocks.select(*share_aggs).distinct().limit(2).count() < 2:
        return sub_blocks.withColumn("type_no", lit(1))

    features = VectorAssembler(
        inputCols=list(share_aggs), outputCol="features"
    ).transform(sub_blocks)
    candidates = [
        KMeans(k=n_types, seed=seed, maxIter=100).fit(features)
        for seed in range(restarts)
    ]
    best_model = min(candidates, key=lambda model: model.summary.trainingCost)
    sort_keys = [
        (center[0] + center[1], cluster_id)
        for cluster_id, center in enumerate(best_model.clusterCenters())
    ]
    type_numbers = lit([sorted(sort_keys).index(key) + 1 for key in sort_keys])
    return best_model.transform(features).select(
        *sub_blocks.columns, type_numbers[col("prediction")].alias("type_no")
    )
