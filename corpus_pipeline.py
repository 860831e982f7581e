"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage
except the last preserves its input columns. All stages accept an empty DataFrame.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsift import files
from regsift.llm import bpe
from regsift.llm.corpus import pack_row, read_corpus_table, unpack_row, sanitized_text
from regsift.llm.mixing import mix_sources
from regsift.llm.quality import keep_good_documents
from regsift.llm.simhash import drop_near_duplicates
from regsift.llm.suffix_dedup import remove_repeated_bytes
from regsift.llm.workers import prepare_workers
from regsift.session import build_session
from regsift.sinks.folder_table import FolderTable
from regsift.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and outliers within each language and source."""
    return keep_good_documents(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    prepare_workers(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring, respecting character boundaries, and update ``n_chars``.

    Documents whose entire text is removed are dropped. Unchanged documents are kept, even if null or empty.
    """
    prepare_workers(spark)
    metadata = pack_row(docs).withField("text", F.when(F.isnotnull("text"), ""))
    deduped_df = remove_repeated_bytes(
        docs.select("doc_id", "text", metadata.alias("row")), 200, whole_characters=True
    )
    text = F.col("kept_bytes").cast("string")
    is_unchanged = F.size("removed_spans") == 0
    row = F.col("row").withField("text", F.when(F.isnotnull("row.text"), text))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length(text)),
        )
    return unpack_row(
        deduped_df.filter(is_unchanged | (F.length("kept_bytes") > 0)).select(
            row.alias("row")
        )
    )


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources (null counts as one), emitting one row per sample. Documents without words are excluded."""
    return unpack_row(
        mix_sources(docs.select("doc_id", "text", "source", pack_row(docs)))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE ``token_ids`` and check the decode round trip. Null text yields no tokens."""
    prepare_workers(spark)
    vocabulary = bpe.Vocabulary()
    token_ids = bpe.encode(sanitized_text(), vocabulary).alias("token_ids")
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        F.sha2(sanitized_text(), 256).alias("text_sha256"),
        token_ids,
    )
    decoded_hash = F.sha2(bpe.decode(F.col("token_ids"), vocabulary), 256)
    return encoded_df.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "round_trip": decoded_hash == F.col("text_sha256"),
        }
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_text),
    ("source_mixing", mix_by_temperature),
    ("bpe_encoding", encode_tokens),
]


def _register_input_dir(spark: SparkSession, output: str, sf_dir: str) -> None:
    """Record the input path in the output directory, or raise if a different input is already recorded."""
    marker_path = f"{output}/_input.txt"
    previous_input = (
        files.read_text(spark, marker_path) if files.exists(spark, marker_path) else ""
    )
    if not previous_input:
        files.write_text(spark, marker_path, sf_dir)
    elif previous_input.rstrip("/") != sf_dir.rstrip("/"):
        raise ValueError(
            f"{output} holds the stages of {previous_input}; choose a new folder for {sf_dir}"
        )


def _read_or_compute(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Read the table at ``path``, computing and writing it first unless a previous attempt completed it."""
    table = FolderTable(spark, path, schema="")
    if not table.has("result"):
        table.replace(compute(), "result")
    return spark.read.parquet(*table.live_folders())


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each result as Parquet.

    Without ``output``, results stay in the shared directory until the application exits. With it, they
    persist under ``output``, and an interrupted run resumes after its last completed stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    if output:
        _register_input_dir(spark, output, sf_dir)
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            _read_or_compute(spark, compute, f"{output}/{name}")
            if output
            else materialize(compute(), name)
        )
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for the stages' results; name it again to resume"
    )
    arguments = parser.parse_args(argv)
    spark = build_session()
    run(spark, arguments.tables, arguments.output)
    for name, _ in STAGES:
        (stage_dir,) = FolderTable(
            spark, f"{arguments.output}/{name}", schema=""
        ).live_folders()
        print(f"{name}: {spark.read.parquet(stage_dir).count()} rows in {stage_dir}")


if __name__ == "__main__":
    main()
