"""Predefined jobs of the form ``job(spark, folder)``, each applying one corpus operator to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift.llm import bpe
from regsift.llm.corpus import document_id, read_corpus_table, sanitized_text
from regsift.llm.mixing import mix_sources
from regsift.llm.packing import pack_documents
from regsift.llm.pivot_search import quantize_vector, top_inner_products
from regsift.llm.quality import evaluate_quality
from regsift.llm.sharding import assign_shards
from regsift.llm.simhash import find_near_duplicate_groups
from regsift.llm.substring_dedup import remove_repeated_passages
from regsift.llm.suffix_dedup import remove_repeated_bytes
from regsift.llm.toxicity import score_toxicity
from regsift.llm.toxicity_training import train_toxicity
from regsift.llm.workers import prepare_workers
from regsift.workspace import materialize, store


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    prepare_workers(spark)
    return read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", *extra_columns
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner product matches for every 20th id, with embeddings quantized in steps of 1/64."""
    prepare_workers(spark)
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def packed_sequences(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them, and return the stored result."""
    sequences = pack_documents(
        _read_documents(spark, folder), bpe.Vocabulary(), sequence_length=2048
    )
    return store(sequences, output) if output else materialize(sequences, "sequences")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    )
    docs = _read_documents(spark, folder)
    model = train_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "evidence.*"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary()
    encoded = _read_documents(spark, folder).select(
        document_id(), bpe.encode(sanitized_text(), vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return assign_shards(read_corpus_table(spark, folder, "documents"), range(256))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    results = evaluate_quality(_read_documents(spark, folder, "lang", "source"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def temperature_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rebalance sources by temperature sampling, returning the selected documents with their repetitions and order."""
    return mix_sources(_read_documents(spark, folder, "source")).drop("text")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document, and return per-document counts and digests."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, folder), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus, and return per-document counts and digests."""
    return remove_repeated_bytes(_read_documents(spark, folder), min_length=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
