"""Helpers for measuring an action's input rows and shuffle bytes from Spark stage metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = get_job_ids()
    action()
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
