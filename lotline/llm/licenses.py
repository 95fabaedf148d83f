"""License detection using an exact set-similarity join between text blocks and license templates.

A block (one line or paragraph) matches a template if it contains a given fraction of the template's distinct
words. Words are ordered by corpus frequency, and three lossless filters leave few candidate pairs to verify
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Notices wrapped over several
lines are found by running the same join on whole documents and then verifying their runs of words.
Everything runs as Spark SQL.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lotline.llm.corpus import (
    ascii_lower,
    ensure_unique_ids,
    stored,
    slice_array,
    select_texts,
)
from lotline.llm.license_texts import PHRASES, TEMPLATES
from lotline.operators.frames import (
    with_columns_no_pushdown,
    named_columns,
    union_by_name,
)

LabeledTexts = Sequence[tuple[str, str]]

# Matches a run of ASCII letters, digits and non-ASCII characters in lowercased text.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

# Templates are broadcast to every task, so their total size is limited.
MAX_TEMPLATE_WORDS = 20_000


def scan_licenses(
    docs: DataFrame,
    phrases: LabeledTexts = PHRASES,
    templates: LabeledTexts = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Detect the licenses mentioned in each document.

    ``n_base`` is the number of exact phrase matches, ``first_word`` and ``last_word`` are the positions of the
    first and last of them among the document's ``n_words``, and ``base_labels`` holds their labels.
    ``matches`` lists every block (0-based) that contains at least ``threshold`` of a template's distinct words.
    ``wrapped`` lists, by first block, every run of words that meets the threshold across any number of line breaks and
    covers more of the template than any one of its blocks. A run is at most twice the template's length, since words
    scattered over a page do not form a notice.

    ``labels`` combines the labels of all three match types, and ``score`` is their highest containment, with phrases
    scoring 1. A block contributes to these only if a matching run overlaps it. A block or run is ignored if a run with
    another label matches a strict superset of its words, so that a Lesser GPL notice is not also reported as GPL.

    Null and empty texts have no words, no labels and a score of 0. An empty input returns no rows.
    See ``corpus.ensure_unique_ids`` for the handling of null and duplicate ids.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    tokenized_templates = [(label, _tokenize(text)) for label, text in templates]
    if sum(len(set(words)) for _, words in tokenized_templates) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_WORDS} words; scan for them in several runs"
        )
    vocabulary = sorted(set().union(*(words for _, words in tokenized_templates)))
    scanned = stored(
        _scan_texts(select_texts(ensure_unique_ids(docs)), phrases, vocabulary),
        "license-blocks",
    )
    blocks = scanned.select("doc_id", posexplode("blocks").alias("block", "words"))
    doc_words = scanned.selectExpr(
        "doc_id", "known", "array_distinct(known.word) AS words"
    )
    words_by_frequency = _sort_by_block_frequency(blocks, vocabulary)
    block_matches, doc_matches = (
        _containment_join(df, tokenized_templates, words_by_frequency, threshold)
        for df in (blocks, doc_words)
    )
    match_struct = "struct(block, label, containment)"
    aggregations = {
        "matches": f"sort_array(collect_list(if(is_line, {match_struct}, NULL)))",
        "wrapped": f"sort_array(collect_list(if(is_wrapped, {match_struct}, NULL)))",
        "named": "collect_set(if(counts, struct(label, containment), NULL))",
    }
    matches_by_doc = (
        _resolve_overlapping_matches(block_matches, _find_matching_runs(doc_matches))
        .groupBy("doc_id")
        .agg(*named_columns(**aggregations))
    )
    return (
        scanned.join(matches_by_doc, "doc_id", "left")
        .withColumns({name: coalesce(name, array()) for name in aggregations})
        .select(
            "doc_id",
            "n_words",
            *named_columns(
                n_base="bigint(size(places))",
                first_word="array_min(places.word)",
                last_word="array_max(places.word)",
                base_labels="sort_array(array_distinct(places.label))",
                labels="sort_array(array_union(places.label, named.label))",
                score="if(size(places) > 0, 1d, coalesce(array_max(named.containment), 0d))",
            ),
            "matches",
            "wrapped",
        )
    )


def _tokenize(text: str) -> list[str]:
    if words := re.findall(WORD_PATTERN, text.encode().lower().decode()):
        return words
    raise ValueError(f"{text!r} has no words")


def _scan_texts(
    texts: DataFrame, phrases: LabeledTexts, vocabulary: list[str]
) -> DataFrame:
    """Tokenize texts and match phrases in one pass. Blocks keep only template words, as no others add to an overlap."""
    lines = split(ascii_lower(col("text")), "\n")
    blocks = transform(
        lines, lambda line: regexp_extract_all(line, lit(WORD_PATTERN), 0)
    )
    empty_matches = array().cast("array<struct<word:bigint,label:string>>")
    block_indices = F.expr(
        "flatten(transform(blocks, (own, block) -> array_repeat(block, size(own))))"
    )
    indexed_words = transform(
        arrays_zip("words", block_indices.alias("block")),
        lambda token, position: when(
            token["words"].isin(vocabulary),
            struct(
                *named_columns(
                    place=position, block=token["block"], word=token["words"]
                )
            ),
        ),
    )
    return (
        texts.select("doc_id", blocks.alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            "doc_id",
            *named_columns(
                n_words="bigint(size(words))",
                places=concat(
                    empty_matches,
                    *(
                        _find_phrase_matches(label, _tokenize(text))
                        for label, text in phrases
                    ),
                ),
                known=array_compact(indexed_words),
                blocks=transform(
                    "blocks",
                    lambda words: array_distinct(
                        F.filter(words, lambda word: word.isin(vocabulary))
                    ),
                ),
            ),
        )
    )


def _find_phrase_matches(label: str, phrase: list[str]) -> Column:
    words = col("words")
    all_positions = sequence(lit(0), size(words) - 1)
    candidate_starts = when(
        array_contains(words, max(phrase, key=len)), all_positions
    ).otherwise(array())
    match_starts = F.filter(
        candidate_starts,
        lambda start: slice_array(words, start, start + len(phrase)) == lit(phrase),
    )
    return transform(
        match_starts,
        lambda start: struct(
            *named_columns(word=start.cast("bigint"), label=lit(label))
        ),
    )


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by the number of blocks in the corpus that contain each word, descending."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: -counts.get(word, 0))


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[str, list[str]]],
    words_by_frequency: list[str],
    threshold: float,
) -> DataFrame:
    """Return every (block, template) pair whose ``containment`` meets the threshold.

    Both sides sort their tokens rarest first. To share ``needed`` tokens, the block must have at least that many
    (length filter), and the first shared token must be followed by ``needed - 1`` more in the template (prefix
    filter) and in the block (positional filter).
    """
    word_ranks = {word: rank for rank, word in enumerate(words_by_frequency, 1)}
    template_records = [
        {
            "number": template_id,
            "label": label,
            "wording": words,
            "template": sorted(map(word_ranks.get, set(words)), reverse=True),
            "needed": math.ceil(Fraction(str(threshold)) * len(set(words))),
        }
        for template_id, (label, words) in enumerate(templates)
    ]
    fields = "number:int,label:string,wording:array<string>,template:array<bigint>,needed:int"
    template_array = from_json(
        lit(json.dumps(template_records)), f"array<struct<{fields}>>"
    )
    prefixes = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select(inline(template_array))
        .selectExpr(
            "*", "explode(slice(template, 1, size(template) - needed + 1)) AS token"
        )
    )
    min_overlap = min((template["needed"] for template in template_records), default=1)
    ranked_words = lit(words_by_frequency).cast("array<string>")
    tokens = sort_array(
        transform("words", lambda word: array_position(ranked_words, word)), asc=False
    )
    return (
        blocks.where(size("words") >= min_overlap)
        .withColumn("tokens", tokens)
        .selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (position, token)",
        )
        .join(broadcast(prefixes), "token")
        .where("size(tokens) >= needed AND size(tokens) - position >= needed")
        .withColumn("shared", array_intersect("template", "tokens"))
        .where("shared[0] = token AND size(shared) >= needed")
        .withColumn("containment", F.expr("size(shared) / size(template)"))
    )


def _find_matching_runs(doc_matches: DataFrame) -> DataFrame:
    """Return the runs of words that meet a template's threshold, with their ``start``, ``blocks`` and ``shared`` words.

    A run's first and last words each occur only once in it. A run is dropped if it overlaps a better one, ranked by
    most template words, then most words in their template positions, then earliest start. Each step inspects a bounded
    number of neighbors, so the running time is linear in the text length.
    """
    matched_words = col("own")
    runs = col("runs")
    max_span = 2 * size("wording")

    def build_window(first_token: Column, index: Column) -> Column:
        return F.filter(
            slice_array(matched_words, index, index + max_span),
            lambda token: token["place"] < first_token["place"] + max_span,
        )

    def is_best(run: Column, index: Column) -> Column:
        return forall(
            slice_array(runs, index - max_span, index + max_span),
            lambda other: (other["start"] > run["stop"])
            | (other["stop"] < run["start"])
            | (other["merit"] <= run["merit"]),
        )

    candidate_runs = "filter(windows, run -> size(run) >= needed AND size(array_distinct(run.word)) >= needed)"
    trimmed_runs = f"transform({candidate_runs}, run -> slice(run, 1, array_position(run.word, element_at(array_distinct(run.word), -1))))"
    minimal_runs = f"filter({trimmed_runs}, run -> size(array_remove(run.word, run[0].word)) = size(run) - 1)"
    n_aligned = "size(filter(run, (it, place) -> it.word = get(wording, place)))"
    run_structs = f"""transform({minimal_runs}, run -> named_struct(
        'start', run[0].place,
        'stop', element_at(run, -1).place,
        'blocks', array_distinct(run.block),
        'shared', array_intersect(wording, run.word),
        'merit', array(size(array_distinct(run.word)), {n_aligned}, -run[0].place)))"""
    column_exprs = {
        "own": "filter(known, it -> array_contains(wording, it.word))",
        "windows": transform(matched_words, build_window),
        "runs": run_structs,
    }
    for name, expr in column_exprs.items():
        doc_matches = with_columns_no_pushdown(doc_matches, **{name: expr})
    return doc_matches.select(
        "doc_id", "number", "label", "template", inline(F.filter(runs, is_best))
    )


def _resolve_overlapping_matches(
    block_matches: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compare each line or run match with the others in its blocks to set the ``is_wrapped`` and ``counts`` flags."""
    match_cols = [
        "doc_id",
        "number",
        "label",
        "start",
        "block",
        "containment",
        "is_line",
    ]
    lines = block_matches.withColumns(
        {"blocks": array("block"), "shared": array_intersect("wording", "words")}
    )
    overlapping_matches = "collect_set(struct(number, label, is_line, shared)) OVER (PARTITION BY doc_id, touched)"
    predicates = {
        "is_covered": "it.is_line AND it.number = number AND size(it.shared) >= size(shared)",
        "is_compact": "NOT it.is_line AND it.number = number",
        "is_outdone": """NOT it.is_line AND it.label <> label
            AND size(it.shared) > size(shared) AND size(array_except(shared, it.shared)) = 0""",
    }
    return (
        union_by_name([lines, runs])
        .withColumns(
            {
                "block": col("blocks")[0],
                "containment": size("shared") / size("template"),
            }
        )
        .selectExpr(
            *match_cols[:-1],
            "start IS NULL AS is_line",
            "shared",
            "explode(blocks) AS touched",
        )
        .selectExpr("*", f"{overlapping_matches} AS others")
        .groupBy(*match_cols)
        .agg(
            *named_columns(
                **{
                    name: f"bool_or(exists(others, it -> {predicate}))"
                    for name, predicate in predicates.items()
                }
            )
        )
        .selectExpr(
            *match_cols, "NOT is_covered AS is_wrapped", "is_compact", "is_outdone"
        )
        .selectExpr(
            "*", "(is_line OR is_wrapped) AND is_compact AND NOT is_outdone AS counts"
        )
    )
