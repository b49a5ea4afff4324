"""Jobs for the corpus operators. Each reads ``documents`` from a data directory and reports on every document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearwatch.llm.byte_pairs import encode_documents
from wearwatch.llm.corpus import read_documents
from wearwatch.llm.licenses import scan_licenses
from wearwatch.llm.merkle import fingerprint_documents
from wearwatch.llm.packing import pack_documents
from wearwatch.llm.quality import evaluate_quality
from wearwatch.llm.repeats import find_repeats
from wearwatch.llm.sharding import assign_shards
from wearwatch.llm.simhash import simhash_components
from wearwatch.llm.token_counts import WordPieceCounter, count_tokens
from wearwatch.llm.toxicity import FactorizationMachine, score_toxicity, train_toxicity
from wearwatch.llm.vocabularies import (
    read_rank_file,
    read_tokenizer_json,
    read_word_pieces,
    get_tokenizer_path,
)
from wearwatch.session import job
from wearwatch.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
PACKING_TOKENIZER = "byte_bpe_50k.json"

# Hold out a quarter of the labels from training for model evaluation.
_IS_HOLDOUT = "coalesce(crc32(string(bigint(doc_id))) % 4 = 2, false)"


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> FactorizationMachine:
    """Train a toxicity model on ``docs`` using the ``labels`` table in ``data_dir``, excluding the holdout set."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return train_toxicity(
        docs, labels.where(f"NOT {_IS_HOLDOUT}").selectExpr("doc_id", "toxic AS label")
    )


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_documents(spark, data_dir)
    scores = score_toxicity(docs, fit_toxicity_model(spark, docs, data_dir))
    return scores.selectExpr(
        "doc_id",
        f"{_IS_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


@job
def repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = 400
) -> DataFrame:
    """Report the byte spans of long repeated passages in each document, with a digest of the remaining text."""
    return find_repeats(read_documents(spark, data_dir), min_length).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
    )


@job
def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document. The ``base`` columns cover only the watchlist phrases."""
    return scan_licenses(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "bigint(array_min(mentions.start)) AS first_word",
        "bigint(array_max(mentions.start)) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


@job
def packing_plan(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 1024,
    tokenizer: str | None = None,
) -> DataFrame:
    """Report the position of each document segment in the packed training sequences."""
    model = read_tokenizer_json(tokenizer or get_tokenizer_path(PACKING_TOKENIZER))
    return pack_documents(
        read_documents(spark, data_dir), model, capacity, keep_ids=False
    )


@job
def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and check whether enough text remains after removing host boilerplate."""
    return evaluate_quality(read_documents(spark, data_dir))


@job
def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Compute each document's SimHash and the minimum id in its near-duplicate group."""
    return simhash_components(read_documents(spark, data_dir), shingle_words, radius)


@job
def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree of sections and paragraphs for each document."""
    return fingerprint_documents(read_documents(spark, data_dir))


@job
def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words and greedy word-piece tokens in each document."""
    pieces = read_word_pieces(vocabulary or get_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(read_documents(spark, data_dir), WordPieceCounter(*pieces))


@job
def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards of approximately equal byte size.

    This strategy does not predict a document's assignment after adding a shard, so ``grown_shard`` is null.
    """
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    manifest = assign_shards(read_documents(spark, data_dir), shards)
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


@job
def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded bytes."""
    model = read_rank_file(ranks or get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encode_documents(
        read_documents(spark, data_dir), model, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
