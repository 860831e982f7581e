"""Tests for the built-in jobs and the corpus pipeline on sample, edge-case and empty tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regsift.llm import queries, queries_sql
from regsift.llm.corpus import read_corpus_table
from regsift.llm.mixing import mix_sources
from regsift.llm.packing import pack_documents
from regsift.llm.sharding import assign_shards
from regsift.llm.substring_dedup import remove_repeated_passages
from regsift.llm.suffix_dedup import remove_repeated_bytes
from regsift.llm.toxicity import ToxicityModel, score_toxicity
from regsift.workspace import materialize
from tests.llm import test_packing, test_simhash, test_suffix_dedup
from tests.llm.support import DOCUMENT_SCHEMA, make_edge_case_rows, documents
from tests.support import make_arrow_table, to_multiset, collect_column

LEADING_COLUMNS = {
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.packed_sequences: "pack bigint, sequence bigint",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.shard_assignment: "doc_id bigint, text string",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.temperature_mix: "doc_id bigint, source string, n_tokens bigint, epoch int, position double",
    queries.substring_dedup: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.suffix_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    corpus_pipeline.run: "doc_id bigint, lang string, source string",
}
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "lot",
    "copies",
    "n_words",
    "Score",
    "shard",
    "epoch",
    "kept",
    "kept_bytes",
    "a.b",
]


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def sample_rows(sample):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]


def run_duckdb_query(query, sf_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
        return Counter(conn.sql(query).fetchall())


def with_conflicting_columns(docs):
    return docs.select(
        "*",
        *[
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.quality_verdicts, queries_sql.TEXT_COUNTS),
    ],
    ids=["nearest_embeddings", "substring_dedup", "quality_verdicts"],
)
def test_job_matches_reference_sql(spark, sample, job, statement):
    assert to_multiset(job(spark, sample).drop("kept", "distance")) == run_duckdb_query(
        statement, sample
    )


def test_simhash_groups_match_brute_force(spark, sample, sample_rows):
    groups = test_simhash.brute_force_simhash_groups(sample_rows)
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert to_multiset(queries.simhash_groups(spark, sample)) == Counter(expected)


def test_suffix_dedup_matches_brute_force(spark, sample, sample_rows):
    assert to_multiset(queries.suffix_dedup(spark, sample)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in test_suffix_dedup.brute_force_suffix_dedup(
            sample_rows, 200
        )
    )


def test_token_digests_match_library_tokenizer(
    spark, sample, sample_rows, library_tokenizer
):
    encoded = [
        (doc_id, library_tokenizer.encode(text).ids, text)
        for doc_id, text in sample_rows
    ]
    assert to_multiset(queries.bpe_round_trip(spark, sample)) == Counter(
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in encoded
    )


def test_packed_sequences_contain_all_documents(
    spark, sample, sample_rows, library_tokenizer, tmp_path
):
    queries.packed_sequences(spark, sample, str(tmp_path / "sequences"))
    segments = test_packing.unpack_sequences(pq.read_table(tmp_path / "sequences"))
    assert segments == test_packing.expected_segments(
        sample_rows, library_tokenizer, 2048
    )


def test_toxicity_f1_exceeds_threshold_on_held_out_set(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, sf_dir)
        .join(read_corpus_table(spark, sf_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows if row.held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.95
    )


def test_quality_verdicts_match_labels_when_base_rules_pass(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    verdicts = queries.quality_verdicts(spark, sf_dir).join(
        read_corpus_table(spark, sf_dir, "labels"), "doc_id"
    )
    assert set(
        to_multiset(verdicts.filter("NOT base_failed").select("quality", "kept"))
    ) == {(1, True), (0, False)}


@pytest.mark.parametrize("job", LEADING_COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, job):
    schemas = {"documents": DOCUMENT_SCHEMA, "labels": "doc_id long, toxic int"}
    for name, schema in (
        schemas | {"embeddings": "vec_id long, embedding array<float>"}
    ).items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{name}.parquet")
    result = job(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result.dtypes)).startswith(LEADING_COLUMNS[job])
    assert result.collect() == []


@pytest.mark.parametrize(
    "operator",
    [
        assign_shards,
        mix_sources,
        remove_repeated_bytes,
        remove_repeated_passages,
        lambda docs: score_toxicity(docs, ToxicityModel(("anber",))),
    ],
)
def test_extra_columns_are_preserved_or_overwritten_without_affecting_results(
    spark, operator
):
    docs = documents(spark, make_edge_case_rows())
    baseline = operator(docs)
    result = operator(with_conflicting_columns(docs)).toArrow()
    actual, expected = (
        sorted(map(str, table.to_pylist()))
        for table in (result.select(baseline.columns), baseline.toArrow())
    )
    assert actual == expected
    for name in CONFLICTING_COLUMN_NAMES:
        assert name.lower() in baseline.columns or result[name].to_pylist() == [
            [(name, 1)]
        ] * len(result)


def test_packing_ignores_extra_columns(spark, vocabulary):
    docs = with_conflicting_columns(documents(spark, [(1, "a b")])).withColumn(
        "pack", F.lit("x")
    )
    assert collect_column(pack_documents(docs, vocabulary), "cu_seqlens") == [[0, 3]]


def test_each_stage_transforms_edge_case_rows(spark, library_tokenizer):
    rows = [
        (*row, None, "web" if i % 4 else None)
        for i, row in enumerate(make_edge_case_rows())
    ]
    stage_dfs = [
        with_conflicting_columns(
            documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], ""), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, trimmed, mixed, encoded = (df.collect() for df in stage_dfs)

    assert len(raw) > len(filtered) > len(deduped) >= len(trimmed) > 0
    pairs = [(row.doc_id, row.text) for row in deduped]
    assert all(
        doc_id == component_id
        for doc_id, _, component_id in test_simhash.brute_force_simhash_groups(pairs)
    )
    expected = [
        (doc_id, kept_bytes.decode(errors="ignore"))
        for doc_id, *_, kept_bytes in test_suffix_dedup.brute_force_suffix_dedup(
            pairs, 200
        )
    ]
    assert (
        Counter((row.doc_id, row.text) for row in trimmed)
        == Counter(pair for pair in expected if pair[1])
        != Counter(pairs)
    )
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert {row.text for row in mixed} <= {row.text for row in trimmed} and len(
        {row.text for row in mixed}
    ) < len(mixed)
    assert sorted(row.token_ids for row in encoded) == sorted(
        library_tokenizer.encode(row.text).ids for row in mixed
    )
    assert all(row.round_trip for row in encoded)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_by_quality, []),
        (corpus_pipeline.keep_one_of_each_group, [1, 3]),
        (corpus_pipeline.cut_repeated_text, [None, 1, 2, 3, 3]),
        (corpus_pipeline.mix_by_temperature, [3, 3]),
        (corpus_pipeline.encode_tokens, [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(spark, stage, kept):
    docs = documents(
        spark, [(None, None, None, None), (1, None), (2, ""), (3, "a b"), (3, "a b")]
    )
    result = stage(spark, docs, "").toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter(kept)
    assert "text" not in result.column_names or to_multiset(result) <= to_multiset(docs)
