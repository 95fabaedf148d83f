"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. Every stage treats null text as empty, drops rows with a null ``doc_id``, deduplicates
on ``doc_id`` and returns an empty table for empty input. Text is never truncated, ties are broken by ``doc_id``, and
extra columns pass through regardless of name or type.

Usage: ``spark-submit corpus_pipeline.py --input FOLDER --output FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lotline.llm.corpus import (
    Workspace,
    freeing_shuffles,
    ensure_unique_ids,
    mark_unique_ids,
    read_table,
    stored,
    exclude_docs,
)
from lotline.llm.exact_dedup import exact_duplicates
from lotline.llm.near_dedup import find_near_duplicates
from lotline.llm.packing import assemble_sequences, pack_pieces
from lotline.llm.queries import SEQUENCE_TOKENS, quality_scores, training_pieces
from lotline.llm.repeats import remove_repeated_substrings
from lotline.session import start_session
from lotline.sinks.files import write_parquet


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the subset of ``docs`` labeled in ``sf_dir``."""
    docs = ensure_unique_ids(docs)
    return exclude_docs(
        docs,
        quality_scores(docs, read_table(spark, sf_dir, "labels")).where(
            "predicted = 0"
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the largest ID."""
    docs = ensure_unique_ids(docs)
    return exclude_docs(
        docs, exact_duplicates(docs, keep="largest", ignore_case=True).where("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    docs = ensure_unique_ids(docs)
    return exclude_docs(docs, find_near_duplicates(docs).where("NOT kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each 100-byte substring, update ``n_chars`` and drop documents this empties."""
    deduped_df = remove_repeated_substrings(docs, depth=100).where(
        "size(removed) = 0 OR text <> ''"
    )
    updated_df = deduped_df.select("row.*", "text").withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return updated_df.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in the training sequences."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet, then its upstream data is deleted, except for the pipeline input.
    Only the first stage needs to validate IDs, since no stage introduces null or duplicate IDs.
    """
    docs = read_table(spark, sf_dir)
    previous_outputs = []
    with freeing_shuffles(spark), Workspace() as output_workspace:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            with Workspace() as stage_workspace:
                with stage_workspace.adopting():
                    stage_df = stage(spark, docs, sf_dir)
                docs = (
                    mark_unique_ids(output_workspace.stored(stage_df, name))
                    if stage_number < len(STAGES)
                    else stored(stage_df, name)
                )
            output_workspace.release(*previous_outputs)
            previous_outputs = [docs]
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate and pack documents for training."
    )
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="gets the sequences and the list of pieces",
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="fills up a sequence; default: 0"
    )
    args = parser.parse_args(argv)
    pieces_df = run(start_session("corpus pipeline"), args.input)
    write_parquet(pieces_df.drop("ids"), f"{args.output}/pieces")
    write_parquet(
        assemble_sequences(pieces_df, SEQUENCE_TOKENS, args.pad_id),
        f"{args.output}/sequences",
    )


if __name__ == "__main__":
    main()
