"""Alerts for buildings that are boarded up again after an occupancy permit.

The permit excludes such a building from the estimate, so the relapse would otherwise go undetected.

Either event may arrive years late. A stream-stream join would need unbounded state for both sides,
and would put all events of a hot handle in one task. Instead, the events are stored in tables, and each
micro-batch is joined to its own and adjacent periods with a regular batch join that can split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, sequence

from lotline import codes, storage
from lotline.functions.dates import days_between, period_index, add_days
from lotline.operators.frames import union_by_name
from lotline.plans.records import dated_permits, with_service_descriptions
from lotline.sinks.tables import AppendOnlyTable
from lotline.sources.tables import read_table
from lotline.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    read_table_stream,
    read_once,
)

RELAPSE_DAYS = 730
_SLOT_DAYS = RELAPSE_DAYS // 10

_BOARD_UP_SCHEMA = (
    "service_id bigint, Handle string, boarded_at timestamp_ntz, period bigint"
)
_OCCUPANCY_SCHEMA = "Handle string, permitted_at timestamp_ntz, period bigint"
_ALERT_SCHEMA = (
    "service_id bigint, permitted_at timestamp_ntz, Handle string, boarded_at timestamp_ntz, "
    "days_after int, period bigint"
)


def stream_board_up_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append to ``output/board_up_alerts`` each board-up that follows an occupancy permit within two years."""
    output = output or storage.new_folder_path(spark, "stream")
    board_ups = AppendOnlyTable(
        spark, f"{output}/board_ups", _BOARD_UP_SCHEMA, ["service_id"], "period"
    )
    occupancies = AppendOnlyTable(
        spark,
        f"{output}/occupancies",
        _OCCUPANCY_SCHEMA,
        ["Handle", "permitted_at"],
        "period",
    )
    alerts = AppendOnlyTable(
        spark,
        f"{output}/board_up_alerts",
        _ALERT_SCHEMA,
        ["service_id", "permitted_at"],
        "period",
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        board_ups.append_unseen(
            events.where("boarded_at IS NOT NULL").drop("permitted_at"), batch_id
        )
        occupancies.append_unseen(
            events.where("boarded_at IS NULL").drop("service_id", "boarded_at"),
            batch_id,
        )
        candidate_periods = {
            int(period) + offset
            for period in alerts.partitions_of(events)
            for offset in (-1, 0, 1)
        }
        board_ups_df = board_ups.read(candidate_periods)
        occupancies_df = occupancies.read(candidate_periods)
        # Each pair is emitted by the batch in which the second of its two events arrives.
        is_new = col("batch_id") == batch_id
        is_old = col("batch_id") < batch_id
        relapse_dfs = [
            _join_relapses(board_ups_df.where(is_new), occupancies_df),
            _join_relapses(board_ups_df.where(is_old), occupancies_df.where(is_new)),
        ]
        alerts.append(union_by_name(relapse_dfs), batch_id)

    run_available_now(
        _read_event_stream(spark, source, files_per_batch),
        f"{output}/checkpoints/board_up_alerts",
        read_once(process_batch),
    )
    return alerts.read().drop("period", "batch_id")


def _read_event_stream(
    spark: SparkSession, source: str, files_per_batch: int
) -> DataFrame:
    """Read board-ups and occupancy permits as one stream, tagging each event with its two-year period."""
    services = read_table_stream(spark, source, "services", files_per_batch)
    board_ups = (
        with_service_descriptions(services, read_table(spark, source, "service_codes"))
        .where(col("descr") == codes.BOARD_UP)
        .selectExpr("service_id", "handle AS Handle", "serviced_at AS boarded_at")
    )
    permits = read_table_stream(spark, source, "permits", files_per_batch).where(
        "permit_kind = 'occupancy'"
    )
    occupancies = dated_permits(permits).selectExpr(
        "Handle", "issued_at AS permitted_at"
    )
    period = period_index(coalesce("boarded_at", "permitted_at"), RELAPSE_DAYS)
    return (
        union_by_name([board_ups, occupancies])
        .withColumn("period", period)
        .dropna(subset=["Handle", "period"])
    )


def _join_relapses(board_ups: DataFrame, occupancies: DataFrame) -> DataFrame:
    """Range-join board-ups to permits, as an equi-join on the time bins covering each permit's two-year window.

    Binning spreads a hot handle over many join keys, and only the first and last bins produce out-of-range pairs.
    """
    permitted_at = col("permitted_at")
    boarded_at = col("boarded_at")
    window_end = add_days(permitted_at, RELAPSE_DAYS)
    time_bins = sequence(
        period_index(permitted_at, _SLOT_DAYS), period_index(window_end, _SLOT_DAYS)
    )
    return (
        board_ups.withColumn("slot", period_index(boarded_at, _SLOT_DAYS))
        .join(
            occupancies.select(
                "Handle", permitted_at, explode(time_bins).alias("slot")
            ),
            ["Handle", "slot"],
        )
        .where((boarded_at > permitted_at) & (boarded_at <= window_end))
        .withColumn("days_after", days_between(permitted_at, boarded_at))
        .drop("slot", "batch_id")
    )
