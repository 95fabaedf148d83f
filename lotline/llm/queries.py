"""Report queries that run each operator with production settings on the ``documents`` table in a folder.

Reports replace large outputs with digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, crc32, lit, lower, size

from lotline.llm import (
    byte_bpe,
    exact_dedup,
    katz,
    lexical_search,
    licenses,
    near_dedup,
    packing,
    quality,
    repeats,
    sharding,
    toxicity,
)
from lotline.llm.corpus import assign_fold, read_table
from lotline.llm.tokenizing import vocabulary_path
from lotline.operators.frames import named_columns

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def load_reference_sql(name: str) -> str:
    """Load a DuckDB query from the ``sql`` folder, which tests use as the reference for a report's columns."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses mentioned in each document as comma-separated labels."""
    scanned = licenses.scan_licenses(read_table(spark, folder))
    label_columns = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    n_matches = (size("matches") + size("wrapped")).cast("bigint")
    return scanned.withColumns({**label_columns, "n_matches": n_matches}).drop(
        "matches", "wrapped"
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    groups = exact_dedup.exact_duplicates(
        read_table(spark, folder), keep="largest", ignore_case=True
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(
        vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_folder)
    )
    return byte_bpe.encode(
        read_table(spark, folder), vocabulary, round_trip=True
    ).select(
        "doc_id",
        *named_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(array_join(CAST(ids AS array<string>), ' '), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings, with a digest of the rest."""
    return repeats.remove_repeated_substrings(
        read_table(spark, folder), depth=100
    ).select(
        "doc_id",
        "n_bytes",
        *named_columns(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using two-word shingles and an edit similarity threshold of 0.8."""
    return near_dedup.find_near_duplicates(read_table(spark, folder))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's assignment across 40 shards balanced by row count, clustered by language, source and size."""
    return sharding.assign_shards(
        read_table(spark, folder), n_shards=40, balance="rows"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve",
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score. Labels from one of five folds are held out for evaluation."""
    return quality_scores(
        read_table(spark, folder), read_table(spark, folder, "labels")
    )


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the ``quality_report`` rows for the given documents and labels."""
    held_out = assign_fold(5) == 0
    scored = quality.classify_quality(
        docs, labels.where(~held_out), cut=QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        *named_columns(predicted="int(accepted)"),
        "strength",
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log10 probability under a Katz trigram model trained with one of seven folds held out."""
    docs = read_table(spark, folder)
    held_out = assign_fold(7) == 2
    model = katz.train(docs.where(~held_out), order=3)
    return katz.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        *named_columns(perplexity="pow(10, -score / n_tokens)"),
    )


def packing_report(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = training_pieces(read_table(spark, folder), tokenizer_folder)
    checksummed = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def training_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize the documents and split them into chunks that fit in a training sequence."""
    tokenizer_path = vocabulary_path("word_bpe_49k.json", tokenizer_folder)
    return packing.chunk_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )


def benchmark_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top ten BM25 matches for each item in the ``benchmark`` table, as contamination candidates."""
    return lexical_search.search(
        read_table(spark, folder), read_table(spark, folder, "benchmark"), k=10
    )


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score. Labels from one of three folds are held out for evaluation."""
    held_out = assign_fold(3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = toxicity.classify_toxicity(
        read_table(spark, folder), labels, cut=TOXICITY_THRESHOLD
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        *named_columns(predicted="int(flagged)"),
        "language",
    )
