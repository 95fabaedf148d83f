"""Near-duplicate clustering with Order MinHash and banded alignment.

Two texts are linked if enough of their sketches match and a word-level alignment confirms the match. The clusters are
exactly the connected components of these links, and bucket sizes are never capped. Even so, few pairs need verifying:

1. Texts with identical word sequences are deduplicated.
2. Each bucket's members are aligned with its most central one, the leader. This connects a cluster of any size in
   linear time.
3. Only buckets that still span several clusters are searched further, and only for cross-cluster pairs. Buckets
   oversized by boilerplate are first split by the texts' rarest bigrams; see ``buckets``.
4. Pairs are prefiltered on length and word bitmaps before alignment. This filter has no false negatives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, collect_list, explode, struct

from lotline.llm.alignment import (
    edit_distance_lower_bounds,
    max_edit_distance,
    is_within_edit_distance,
    build_word_bitmaps,
)
from lotline.llm.arrays import (
    NOT_ALPHANUMERIC,
    SLICE_BYTES,
    to_list_array,
    hash_words,
    chunk_ranges,
    slice_batches,
)
from lotline.llm.buckets import find_multi_group_buckets, bucket_by_rare_bigrams
from lotline.llm.corpus import Workspace, ensure_unique_ids, stored, select_texts
from lotline.llm.order_minhash import OrderMinHash
from lotline.operators.components import connected_components
from lotline.operators.frames import named_columns
from lotline.operators.keyed import skew_safe_join
from lotline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SKETCH_SCHEMA = (
    "doc_id bigint, digest binary, n_words bigint, bitmap binary, buckets array<bigint>"
)
_LINKS_SCHEMA = "a bigint, b bigint"
_COMPARISON_GROUP_KEYS = ("bucket", "party", "block")
_CANDIDATES_SCHEMA = "bucket bigint, party bigint, block bigint, doc_id bigint, own bigint, partners array<bigint>"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    scheme: OrderMinHash = OrderMinHash(),
    crowd: int = 256,
) -> DataFrame:
    """Return each document's ``class_id`` (the smallest id in its cluster), ``class_size`` and ``kept`` flag.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Similarity is 1 minus the
    word-level edit distance divided by the longer text's length, and must be at least ``threshold``. A threshold
    below 0.8 needs a ``scheme`` with more sketches. A task compares at most about twice ``crowd`` texts at a time;
    this limit does not affect the clusters.

    Two columns support auditing. ``n_links`` counts the document's links that were verified while building its cluster,
    which may not be all of its links. ``linked_id`` is the smallest neighbor id among them, or null for a singleton.

    Texts without words match only if they are identical, and null is treated as empty. Empty input returns no rows. For
    null and duplicate ids, long texts and extra columns, see ``corpus``.
    """
    if not 0 < threshold <= 1 or crowd < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the crowd at least 1"
        )
    texts = select_texts(ensure_unique_ids(docs))
    with Workspace() as work:
        sketches = work.stored(
            texts.mapInArrow(partial(_compute_sketches, scheme=scheme), _SKETCH_SCHEMA),
            "sketches",
        )
        min_ids = sketches.groupBy("digest").agg(*named_columns(original="min(doc_id)"))
        canonical_ids = work.stored(
            skew_safe_join(sketches, min_ids, "digest").select("doc_id", "original"),
            "originals",
        )
        deduplicated = sketches.where("n_words > 0").join(
            canonical_ids.where("doc_id = original"), "doc_id", "semi"
        )
        shared_buckets = work.stored(
            _find_shared_buckets(deduplicated, scheme.min_agreeing), "shared-buckets"
        )
        candidates = shared_buckets.hint("merge").join(
            sketches.select("doc_id", "n_words", "bitmap"), "doc_id"
        )
        candidates = work.stored(
            candidates.hint("merge").join(texts, "doc_id"), "suspects"
        )
        work.release(sketches, shared_buckets)

        search = _LinkSearch(
            work,
            candidates,
            Fraction(threshold).limit_denominator(),
            scheme.min_agreeing,
            crowd,
        )
        links = search.links_to_leaders()
        n_links = links.count()
        components = work.stored(connected_components(links, n_links), "groups")
        cross_links = search.links_across(components)
        if n_cross_links := cross_links.count():
            links = links.union(cross_links)
            components = connected_components(links, n_links + n_cross_links)

        assignments = skew_safe_join(
            canonical_ids, components.toDF("original", "component"), "original", "left"
        )
        members = assignments.selectExpr(
            "doc_id", "coalesce(component, original) AS component"
        )
        link_stats = _aggregate_links(
            links.union(canonical_ids.where("doc_id <> original"))
        )
        members = stored(members.join(link_stats, "doc_id", "left"), "members")
    clusters = members.groupBy("component").agg(
        *named_columns(class_id="min(doc_id)", class_size="count(*)")
    )
    return skew_safe_join(members, clusters, "component").selectExpr(
        "doc_id",
        "class_id",
        "class_size",
        "doc_id = class_id AS kept",
        "coalesce(n_links, 0) AS n_links",
        "linked_id",
    )


def _find_shared_buckets(sketches: DataFrame, min_agreeing: int) -> DataFrame:
    """Return the shared buckets, smallest first, and their total size for each text that shares enough buckets."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    return (
        skew_safe_join(
            entries,
            entries.groupBy("bucket").count().where("count > 1").hint("merge"),
            "bucket",
        )
        .groupBy("doc_id")
        .agg(
            *named_columns(
                buckets="sort_array(collect_list(struct(count, bucket))).bucket",
                centrality="sum(count)",
            )
        )
        .where(F.size("buckets") >= min_agreeing)
    )


def _aggregate_links(links: DataFrame) -> DataFrame:
    endpoints = links.selectExpr(
        "inline(array(struct(a AS doc_id, b AS other), struct(b AS doc_id, a AS other)))"
    )
    return endpoints.groupBy("doc_id").agg(
        *named_columns(n_links="count(*)", linked_id="min(other)")
    )


class _LinkSearch:
    """Generates and verifies candidate pairs among the texts that share enough buckets to be linked."""

    def __init__(
        self,
        work: Workspace,
        candidates: DataFrame,
        threshold: Fraction,
        min_agreeing: int,
        crowd: int,
    ):
        self.work, self.suspects = work, candidates
        self.threshold = threshold
        self.min_agreeing = min_agreeing
        self.crowd = crowd
        # Prefix filter: a pair's smallest shared bucket is followed by at least ``min_agreeing - 1`` larger ones.
        prefix_expr = (
            f"explode(slice(buckets, 1, size(buckets) - {min_agreeing} + 1)) AS bucket"
        )
        probes = candidates.selectExpr("doc_id", "centrality", prefix_expr)
        leaders = probes.groupBy("bucket").agg(
            *named_columns(leader="max(struct(centrality, doc_id)).doc_id")
        )
        followers = (
            skew_safe_join(probes, leaders, "bucket")
            .where("doc_id <> leader")
            .drop("centrality")
        )
        self.followers = work.stored(followers, "followers")

    def links_to_leaders(self) -> DataFrame:
        """Return verified links from each bucket's members to its leader, the member with the most sketch matches."""
        pairs = self.followers.selectExpr("doc_id AS a", "leader AS b").distinct()
        pairs = self._with_sides(pairs, "buckets", "n_words", "bitmap")
        matching_pairs = pairs.where(
            F.size(array_intersect("buckets_a", "buckets_b")) >= self.min_agreeing
        )
        prefilter, verify = (
            partial(func, threshold=self.threshold)
            for func in (_prefilter_pairs, _verify_pairs)
        )
        candidates = matching_pairs.drop("buckets_a", "buckets_b").mapInArrow(
            prefilter, _LINKS_SCHEMA
        )
        return self.work.stored(
            self._with_sides(candidates, "text").mapInArrow(verify, _LINKS_SCHEMA),
            "links",
        )

    def links_across(self, components: DataFrame) -> DataFrame:
        """Return enough links to merge all linked components. Text is joined only to members of a candidate pair."""
        threshold = self.threshold

        def verify(group: pa.Table) -> pa.Table:
            return _verify_comparison_group(group, threshold)

        prefilter = partial(
            _prefilter_comparison_groups,
            threshold=threshold,
            min_agreeing=self.min_agreeing,
        )
        candidates = self._meetings(self._open_buckets(components)).mapInArrow(
            prefilter, _CANDIDATES_SCHEMA
        )
        members = candidates.join(
            self.suspects.select("doc_id", "text").hint("merge"), "doc_id"
        )
        return self.work.stored(
            members.groupBy(*_COMPARISON_GROUP_KEYS).applyInArrow(
                verify, _LINKS_SCHEMA
            ),
            "links",
        )

    def _with_sides(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Join ``columns`` onto both sides of each pair.

        A leader may be a hot key, so the member side is joined last and determines how comparisons are partitioned.
        """
        for side in "ba":
            side_df = self.suspects.selectExpr(
                f"doc_id AS {side}", *(f"{name} AS {name}_{side}" for name in columns)
            )
            pairs = pairs.join(side_df.hint("merge"), side)
        return pairs

    def _open_buckets(self, components: DataFrame) -> DataFrame:
        """Return ``find_multi_group_buckets`` rows that cover every candidate pair not yet in the same component.

        Linked texts in an oversized bucket share a rare bigram. If that bigram's bucket is also oversized, both texts
        consist mostly of one template. Only such texts stay in their original oversized bucket.
        """
        assignments = self.followers.join(
            components.toDF("doc_id", "own"), "doc_id", "left"
        )
        buckets = find_multi_group_buckets(
            assignments.selectExpr("bucket", "doc_id", "coalesce(own, doc_id) AS own"),
            self.work,
        )
        is_oversized = col("n_outside") > self.crowd
        oversized = buckets.where(is_oversized).select("bucket", "doc_id", "own")
        # Texts that can differ in more than half their words are not guaranteed to share a bigram.
        if self.threshold < 0.5 or oversized.isEmpty():
            return buckets
        texts = (
            oversized.select("doc_id", "own")
            .distinct()
            .join(self.suspects.select("doc_id", "text"), "doc_id")
        )
        bigram_buckets = bucket_by_rare_bigrams(texts, self.threshold, self.work)
        templated = find_multi_group_buckets(
            oversized.join(bigram_buckets.where(is_oversized), "doc_id", "semi"),
            self.work,
        )
        return (
            buckets.where(~is_oversized)
            .unionByName(bigram_buckets.where(~is_oversized))
            .unionByName(templated)
        )

    def _meetings(self, buckets: DataFrame) -> DataFrame:
        """Collect each bucket into comparison groups, with one row of ``members`` per group.

        Only members outside the bucket's largest component act as probes. A bucket too large for one task is hash
        partitioned on both the build side (``block``) and the probe side (``party``), with one group per combination.
        """
        doc_buckets = buckets.groupBy("doc_id", "own").agg(
            *named_columns(
                entries="sort_array(collect_list(struct(size, bucket, n_outside, outside)))"
            )
        )
        members = (
            doc_buckets.join(
                self.suspects.select("doc_id", "buckets", "n_words", "bitmap"), "doc_id"
            )
            .selectExpr("*", "posexplode(entries) AS (place, entry)")
            .selectExpr("*", "entry.*", "slice(entries.bucket, 1, place) AS earlier")
        )
        n_probe_parts, n_build_parts = (
            f"ceil({size} / {self.crowd})" for size in ("n_outside", "size")
        )
        probe_part, build_part = (
            f"pmod(xxhash64(doc_id), {count})"
            for count in (n_probe_parts, n_build_parts)
        )
        build_keys = f"transform(sequence(0, {n_probe_parts} - 1), party -> named_struct('party', party, 'block', {build_part}))"
        probe_keys = f"transform(sequence(0, {n_build_parts} - 1), block -> named_struct('party', {probe_part}, 'block', block))"
        side_flags = named_columns(
            visits=f"outside AND party = {probe_part}", hosts=f"block = {build_part}"
        )
        member = struct(
            "doc_id",
            "own",
            "outside",
            "n_words",
            "bitmap",
            "buckets",
            "earlier",
            *side_flags,
        )
        return (
            members.selectExpr(
                "*",
                f"inline(array_union({build_keys}, if(outside, {probe_keys}, array())))",
            )
            .groupBy(*_COMPARISON_GROUP_KEYS)
            .agg(collect_list(member).alias("members"))
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], scheme: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, counts = hash_words(batch["text"], NOT_ALPHANUMERIC)
        digests = [
            hashlib.blake2b(
                doc_words if len(doc_words) else text.as_buffer(), digest_size=16
            ).digest()
            for doc_words, text in zip(
                np.split(words, np.cumsum(counts)), batch["text"]
            )
        ]
        buckets = to_list_array(
            scheme.sketch(words, counts).ravel().view(np.int64),
            np.full(len(batch), scheme.n_sketches),
        )
        columns = [
            batch["doc_id"],
            digests,
            counts,
            build_word_bitmaps(words, counts),
            buckets,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "digest", "n_words", "bitmap", "buckets"]
        )


def _prefilter_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words = np.concatenate([batch["n_words_a"], batch["n_words_b"]])
        a = np.arange(len(batch))
        bitmaps = pa.concat_arrays([batch["bitmap_a"], batch["bitmap_b"]])
        yield batch.select(["a", "b"]).take(
            _filter_candidate_pairs(n_words, bitmaps, a, a + len(batch), threshold)
        )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, column="text_a"):
        is_link = [
            _is_near_duplicate(a, b, threshold)
            for a, b in zip(
                _word_hashes_per_text(batch["text_a"]),
                _word_hashes_per_text(batch["text_b"]),
            )
        ]
        yield batch.select(["a", "b"]).filter(pa.array(is_link))


def _prefilter_comparison_groups(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, min_agreeing: int
) -> Iterator[pa.RecordBatch]:
    """Yield the members of cross-component candidate pairs, listing each probe's candidates in ``partners``.

    Two texts that share several buckets are compared only in the first.
    """
    for group in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        members = pa.RecordBatch.from_struct_array(group["members"].flatten())
        component, is_outside, is_probe, is_build = (
            np.asarray(members[name]) for name in ("own", "outside", "visits", "hosts")
        )
        is_candidate = (
            is_probe[:, None]
            & is_build
            & (~is_outside | (component[:, None] < component))
        )
        is_candidate &= (_pairwise_overlap_counts(members["earlier"]) == 0) & (
            _pairwise_overlap_counts(members["buckets"]) >= min_agreeing
        )
        a, b = np.nonzero(is_candidate)
        pair_indices = _filter_candidate_pairs(
            members["n_words"].to_numpy(), members["bitmap"], a, b, threshold
        )
        a, b = a[pair_indices], b[pair_indices]
        if len(member_indices := np.union1d(a, b)):
            partners = to_list_array(
                members["doc_id"].take(b),
                np.bincount(a, minlength=len(members))[member_indices],
            )
            columns = {
                name: group[name].take(np.zeros_like(member_indices))
                for name in _COMPARISON_GROUP_KEYS
            }
            columns |= {
                name: members[name].take(member_indices) for name in ("doc_id", "own")
            }
            yield pa.record_batch(columns | {"partners": partners})


def _verify_comparison_group(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Align the candidate pairs in one comparison group and return the verified links.

    Pairs whose components have already been merged are skipped, so a clique costs one alignment per member.
    """
    group = group.sort_by("doc_id")
    doc_ids = group["doc_id"].to_pylist()
    words = dict(zip(doc_ids, _word_hashes_per_text(group["text"].combine_chunks())))
    components, links = dict(zip(doc_ids, group["own"].to_pylist())), []
    for a, partners in zip(doc_ids, group["partners"].to_pylist()):
        for b in sorted(partners):
            if components[a] != components[b] and _is_near_duplicate(
                words[a], words[b], threshold
            ):
                links.append((a, b))
                components = {
                    doc_id: components[a] if label == components[b] else label
                    for doc_id, label in components.items()
                }
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])


def _pairwise_overlap_counts(lists: pa.ListArray) -> np.ndarray:
    """Return a matrix of intersection sizes between lists. Only the off-diagonal entries are meaningful."""
    _, codes, counts = np.unique(
        lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[codes]
    incidence = np.zeros((len(lists), np.count_nonzero(counts > 1)), np.float32)
    incidence[
        pc.list_parent_indices(lists).to_numpy()[is_shared],
        (np.cumsum(counts > 1) - 1)[codes[is_shared]],
    ] = 1
    return incidence @ incidence.T


def _filter_candidate_pairs(
    n_words: np.ndarray,
    bitmaps: pa.Array,
    a: np.ndarray,
    b: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return each ``i`` for which the texts at indices ``a[i]`` and ``b[i]`` pass the length and bitmap filters."""
    shorter, longer = np.where(n_words[a] <= n_words[b], [a, b], [b, a])
    length_diffs = n_words[longer] - n_words[shorter]
    max_distances = max_edit_distance(n_words[longer], threshold)
    lower_bounds = length_diffs.copy()
    candidates = np.flatnonzero(length_diffs <= max_distances)
    for start, stop in chunk_ranges(n_words[longer[candidates]], SLICE_BYTES):
        chunk = candidates[start:stop]
        lower_bounds[chunk] = edit_distance_lower_bounds(
            bitmaps.take(shorter[chunk]),
            bitmaps.take(longer[chunk]),
            length_diffs[chunk],
        )
    return np.flatnonzero(lower_bounds <= max_distances)


def _word_hashes_per_text(texts: pa.Array) -> list[np.ndarray]:
    words, counts = hash_words(texts, NOT_ALPHANUMERIC)
    return np.split(words, np.cumsum(counts)[:-1])


def _is_near_duplicate(a: np.ndarray, b: np.ndarray, threshold: Fraction) -> bool:
    return is_within_edit_distance(
        a, b, max_edit_distance(max(len(a), len(b)), threshold)
    )
