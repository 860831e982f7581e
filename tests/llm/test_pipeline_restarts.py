"""Tests for resuming an interrupted pipeline run, using stub stages."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import make_arrow_table, to_multiset


@pytest.fixture
def tables(tmp_path):
    rows = [(doc_id, f"text {doc_id}", "en", "web") for doc_id in range(4)]
    pq.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_failed_run_resumes_after_last_completed_stage(spark, tables, monkeypatch):
    calls, output_dir = [], f"{tables}/output"

    def filter_by_id(spark, docs, sf_dir):
        calls.append("keep_late")
        return docs.filter("doc_id > 1")

    def uppercase_text(spark, docs, sf_dir):
        calls.append("shout")
        should_fail = (F.col("doc_id") == 3) & F.lit(calls.count("shout") == 1)
        return docs.withColumn(
            "text",
            F.when(should_fail, F.raise_error("power cut")).otherwise(F.upper("text")),
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("keep_late", filter_by_id), ("shout", uppercase_text)],
    )
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.run(spark, tables, output_dir)
    for _ in range(2):
        result = corpus_pipeline.run(spark, tables, output_dir)
        assert to_multiset(result.select("doc_id", "text")) == {
            (2, "TEXT 2"): 1,
            (3, "TEXT 3"): 1,
        }
    assert calls == ["keep_late", "shout", "shout"]


def test_rejects_output_dir_created_from_different_input(spark, tables, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("same", lambda spark, docs, sf_dir: docs)]
    )
    corpus_pipeline.run(spark, tables, f"{tables}/output").write.parquet(
        f"{tables}/other/documents.parquet"
    )
    with pytest.raises(ValueError, match="choose a new folder"):
        corpus_pipeline.run(spark, f"{tables}/other", f"{tables}/output")


def test_cli_reports_row_count_for_each_stage_even_if_empty(
    spark, tables, monkeypatch, capsys
):
    stages = [
        ("all", lambda spark, docs, sf_dir: docs),
        ("none", lambda spark, docs, sf_dir: docs.filter("false")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main([tables, f"{tables}/output"])
    assert [line.split(" in ")[0] for line in capsys.readouterr().out.splitlines()] == [
        "all: 4 rows",
        "none: 0 rows",
    ]
