"""Sessionization and as-of joins that avoid sorting a key's full history in one task.

Both operators bucket time into periods. A window over a whole key sees one row per period, so its size
is bounded by the time range rather than the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, desc_nulls_first, lag, struct

from lotline.functions.dates import period_index, add_days
from lotline.operators.frames import Expression, named_columns, union_by_name

_LOOKUP_PERIOD_DAYS = 30


def sessionize(
    events: DataFrame, key: str, time_col: str, gap_days: int, **aggs: Expression
) -> DataFrame:
    """Split each key's events into sessions at gaps of more than ``gap_days``.

    Returns ``key``, a 1-based ``session_no``, ``started_at``, ``ended_at`` and the aggregates. Each aggregate is
    applied twice, so it must be re-aggregatable, like a sum, and named after the column it reduces.
    """
    # A period is no longer than the gap, so it contains no session boundary and can be reduced to one row.
    periods = events.groupBy(key, period_index(col(time_col), gap_days)).agg(
        *named_columns(started_at=F.min(time_col), ended_at=F.max(time_col), **aggs)
    )
    key_window = Window.partitionBy(key).orderBy("started_at")
    is_new_session = col("started_at") > add_days(
        lag("ended_at").over(key_window), gap_days
    )
    return (
        periods.withColumn("after_gap", is_new_session)
        .withColumn(
            "session_no", (count_if("after_gap").over(key_window) + 1).cast("int")
        )
        .groupBy(key, "session_no")
        .agg(
            *named_columns(
                started_at="min(started_at)", ended_at="max(ended_at)", **aggs
            )
        )
    )


def asof_join_forward(
    probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str
) -> DataFrame:
    """Join each probe to the earliest event with the same key at or after the probe's time (a forward as-of join).

    The event columns are null if there is no match. Times must not be null. Null keys match each other.
    """
    payload_cols = [name for name in events.columns if name not in (key, event_time)]
    timeline = union_by_name(
        [
            probes.select(key, *named_columns(_at=probe_time, _probe="struct(*)")),
            events.select(
                key,
                *named_columns(
                    _at=event_time, _event=struct(event_time, *payload_cols)
                ),
            ),
        ]
    ).withColumn("_period", period_index(col("_at"), _LOOKUP_PERIOD_DAYS))

    # Backfill each period with the earliest event of all later periods, so it can be processed independently.
    later_periods = (
        Window.partitionBy(key)
        .orderBy(desc("_period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    backfilled_events = (
        timeline.groupBy(key, "_period")
        .agg(F.min("_event").alias("_event"))
        .withColumn("_event", F.min("_event").over(later_periods))
        .where("_event IS NOT NULL")
    )
    lookahead_window = Window.partitionBy(key, "_period").orderBy(
        desc_nulls_first("_at")
    )
    return (
        union_by_name([timeline, backfilled_events])
        .withColumn("_event", F.min("_event").over(lookahead_window))
        .where("_probe IS NOT NULL")
        .select("_probe.*", "_event.*")
    )
