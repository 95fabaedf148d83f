"""Aggregate multiple record sources into one wide row per handle.

Instead of one aggregation and one join per source, the sources are unioned and aggregated together. Any
number of sources then costs one shuffle, of rows that are already partially aggregated. Sources that
are bucketed identically need no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame

from lotline.operators.frames import Expression, named_columns, union_by_name

# The bucketing column shared by stored tables. Its value is derived from the handle.
BUCKET_COLUMN = "_place"


def get_bucket_columns(df: DataFrame) -> list[str]:
    """Return ``[BUCKET_COLUMN]`` if present, else ``[]``. Spark tracks bucketing only while that column is selected."""
    return [BUCKET_COLUMN] if BUCKET_COLUMN in df.columns else []


@dataclass(frozen=True)
class FeatureSource:
    """A three-stage definition of parcel features derived from a set of records.

    facts: one row per record, batch or streaming, with its ``Handle``.
    tallies: aggregates over a handle's facts. They must ignore rows whose fact columns are all
        null, because that is how rows from other sources appear after the union.
    features: the output columns, computed from the aggregates.
    """

    facts: DataFrame
    tallies: Mapping[str, Expression]
    features: Mapping[str, Expression] = field(default_factory=dict)

    def tally(self, *group_by: Column | str) -> DataFrame:
        return self.facts.groupBy(*group_by).agg(*named_columns(**self.tallies))

    def per_handle(self) -> DataFrame:
        """Return one row of features per handle. Null handles form their own group."""
        return self.tally("Handle").select("Handle", *named_columns(**self.features))


def combine_sources(sources: Sequence[FeatureSource]) -> FeatureSource:
    """Combine several sources into one that needs only a single aggregation."""
    name_counts = Counter(name for source in sources for name in source.tallies)
    if duplicate_names := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"more than one source tallies {duplicate_names}")
    facts = union_by_name(source.facts for source in sources)
    return FeatureSource(
        (
            facts
            if all(get_bucket_columns(source.facts) for source in sources)
            else facts.drop(BUCKET_COLUMN)
        ),
        {name: agg for source in sources for name, agg in source.tallies.items()},
        {
            name: feature
            for source in sources
            for name, feature in source.features.items()
        },
    )


def condensed(source: FeatureSource) -> FeatureSource:
    """Pre-aggregate a bucketed source to one row per handle, without a shuffle. Other sources are returned unchanged.

    This avoids widening its raw records with the columns of the sources it is combined with. Each aggregate must have
    the same name as the fact column it reduces.
    """
    return (
        replace(source, facts=source.tally(BUCKET_COLUMN, "Handle"))
        if get_bucket_columns(source.facts)
        else source
    )


def join_feature_sources(base: FeatureSource, *others: FeatureSource) -> DataFrame:
    """Return one row per handle in ``base``, with the aggregates and features of all sources.

    Null handles match each other. Each side is grouped by a non-null encoding of the handle, so the
    sort-merge join can reuse that partitioning with no further shuffle or broadcast.

    If all facts have ``BUCKET_COLUMN``, each aggregate in ``others`` must be named after the fact column it reduces.
    """
    if all(get_bucket_columns(source.facts) for source in (base, *others)):
        return _join_bucketed(base, *others)
    join_keys = {"_text": "coalesce(Handle, '')", "_missing": "Handle IS NULL"}
    joined = base.tally(*named_columns(**join_keys))
    features = {"Handle": "if(_missing, NULL, _text)", **base.features}
    for other in others:
        joined = joined.join(
            other.tally(*named_columns(**join_keys)).hint("merge"),
            list(join_keys),
            "left",
        )
        features.update(other.features)
    return joined.select("*", *named_columns(**features)).drop(*join_keys)


def _join_bucketed(base: FeatureSource, *others: FeatureSource) -> DataFrame:
    """Join bucketed sources by pre-aggregating ``others``, then aggregating them again with the facts of ``base``.

    Spark would shuffle for a join on more than the bucket column, but not for an aggregation.
    """
    facts = base.facts.selectExpr("*", "true AS _in_base")
    aggs = {**base.tallies, "_in_base": "bool_or(_in_base)"}
    combined = combine_sources(
        [FeatureSource(facts, aggs, base.features), *map(condensed, others)]
    )
    return (
        combined.tally(BUCKET_COLUMN, "Handle")
        .where("_in_base")
        .select("*", *named_columns(**combined.features))
        .drop(BUCKET_COLUMN, "_in_base")
    )
