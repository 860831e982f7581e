"""Corpus-wide fingerprint lookups that shuffle only a few bytes per fingerprint.

Duplicate detection needs a fingerprint for nearly every word. As Spark rows, each with a document and
a position, these would be several times the size of the corpus. Instead, documents are hash-partitioned
into small *batches*, identified by the ``lot`` column. Each batch sends its distinct fingerprints to
*buckets*, one packed row per bucket, then receives the relevant ones and locates them in its own texts.

A fingerprint is sent once per batch regardless of frequency, so common ones do not cause bucket skew.
A batch's contents and order depend only on row values, so task retries send identical messages.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.llm.arrays import lengths_to_offsets, find_segment_indices, run_offsets
from regsift.llm.corpus import pack_row, document_id, unpack_row, sanitized_text
from regsift.operators.skew import get_shuffle_partitions

MIN_BATCH_BYTES = 256 << 10
DEFAULT_BATCH_BYTES = 2 << 20
MAX_BATCH_BYTES = 32 << 20
BATCHES_PER_PARTITION = 4
BATCH_BYTES_PER_BUCKET_ENTRY = 2
TARGET_MESSAGE_ENTRIES = 64
MESSAGE_SCHEMA = "lot long, bucket long, records binary"


def choose_batch_bytes(docs: DataFrame, corpus_bytes: int) -> int:
    """Choose the batch size in bytes. A small corpus gets small batches so that all partitions have work.

    Every batch writes to every bucket, so both grow on a large corpus to avoid undersized messages.
    """
    bytes_for_parallelism = min(
        corpus_bytes // (BATCHES_PER_PARTITION * get_shuffle_partitions(docs)),
        DEFAULT_BATCH_BYTES,
    )
    bytes_for_full_messages = math.isqrt(
        corpus_bytes * BATCH_BYTES_PER_BUCKET_ENTRY * TARGET_MESSAGE_ENTRIES
    )
    return min(
        max(bytes_for_parallelism, bytes_for_full_messages, MIN_BATCH_BYTES),
        MAX_BATCH_BYTES,
    )


def assign_batches(docs: DataFrame, corpus_bytes: int, batch_bytes: int) -> DataFrame:
    """Hash-partition documents into batches and deduplicate identical rows.

    Returns each distinct ``row`` (with its text blanked) with its ``doc_id``, ``text``, ``lot`` and number of
    ``copies``. Every step that groups the result by ``lot`` reuses the same shuffle files, so texts are shuffled once.
    """
    rows = docs.select(
        document_id(),
        sanitized_text(),
        pack_row(docs).withField("text", F.lit("")).alias("others"),
    )
    batch_id = F.pmod(
        F.xxhash64("doc_id", "text"),
        F.lit(max(1, math.ceil(corpus_bytes / batch_bytes))),
    )
    partitioned = rows.withColumn("lot", batch_id).repartition("lot")
    deduplicated = partitioned.groupBy("lot", "doc_id", "text", "others").agg(
        F.count("*").alias("copies")
    )
    # Rename after aggregating, because the optimizer renames grouping columns that contain a map.
    return deduplicated.withColumnRenamed("others", "row")


def in_order(lot: pa.Table) -> pa.RecordBatch:
    """Sort a batch's rows by id and text, with null ids last."""
    return (
        lot.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )


def apply_with_replies(
    batches: DataFrame, replies: DataFrame, func: Callable, schema
) -> DataFrame:
    """Cogroup batches with their replies, sort each batch's rows and apply ``func(lot, replies)``."""
    cogrouped = batches.groupBy("lot").cogroup(replies.groupBy("lot"))
    return cogrouped.applyInArrow(
        lambda lot, batch_replies: func(in_order(lot), batch_replies), schema
    )


def build_result_rows(
    batches: DataFrame, replies: DataFrame, func: Callable, result_types: dict[str, str]
) -> DataFrame:
    """Return the input rows without ``text``, plus the ``result_types`` columns from ``func(lot, replies)``."""

    def add_results(lot: pa.RecordBatch, batch_replies: pa.Table) -> pa.Table:
        return pa.table(
            {"row": lot["row"], "copies": lot["copies"], **func(lot, batch_replies)}
        )

    placeholders = [
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in result_types.items()
    ]
    rows = apply_with_replies(
        batches,
        replies,
        add_results,
        batches.select("row", "copies", *placeholders).schema,
    )
    exploded = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return unpack_row(exploded, *result_types).drop("text")


def find_indices(values: np.ndarray, unique_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``unique_values``, or -1 if it is missing."""
    return pd.Index(unique_values).get_indexer(values)


@dataclass(frozen=True)
class Exchange:
    """One round of requests and replies. Both are NumPy records whose ``key`` is the low 32 bits of a code.

    A *code* is a fingerprint reduced to a bucket id and 32 bits. The bucket count scales with the
    corpus, so the collision rate is independent of corpus size.
    """

    buckets: int
    question: np.dtype
    reply: np.dtype

    @classmethod
    def sized_for(
        cls,
        num_fingerprints: float,
        batch_bytes: int,
        request_fields: list,
        reply_fields: list,
    ) -> "Exchange":
        """Create an exchange sized for about ``num_fingerprints``, with the given record fields after the key."""
        num_buckets = max(
            2, math.ceil(num_fingerprints * BATCH_BYTES_PER_BUCKET_ENTRY / batch_bytes)
        )
        return cls(
            num_buckets,
            np.dtype([("key", "<u4"), *request_fields]),
            np.dtype([("key", "<u4"), *reply_fields]),
        )

    def codes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Convert 64-bit fingerprints to codes."""
        return (
            (fingerprints >> 32) * self.buckets >> 32 << 32 | fingerprints & 0xFFFFFFFF
        ).view(np.int64)

    def ask(
        self, lot: pa.RecordBatch, codes: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        """Build a batch's request messages, one per bucket. ``codes`` must be sorted."""
        offsets = run_offsets(codes >> 32)
        batch_ids = np.full(len(offsets) - 1, lot["lot"][0].as_py())
        return _encode_messages(
            batch_ids,
            codes[offsets[:-1]] >> 32,
            offsets,
            self.question,
            {"key": codes, **fields},
        )

    def answer(self, messages: DataFrame, handler: Callable) -> DataFrame:
        """Process the requests in each bucket and return the replies.

        ``handler(requests)`` returns a mask of the requests to reply to, and reply fields for all requests.
        """

        def build_replies(bucket_messages: pa.Table) -> pa.Table:
            requests, offsets = _decode_messages(bucket_messages, self.question)
            reply_mask, fields = handler(requests)
            message_idx = find_segment_indices(offsets, np.flatnonzero(reply_mask))
            reply_offsets = run_offsets(message_idx)
            routing_keys = bucket_messages.select(["lot", "bucket"]).take(
                message_idx[reply_offsets[:-1]]
            )
            fields = {
                name: values[reply_mask]
                for name, values in {"key": requests["key"], **fields}.items()
            }
            return _encode_messages(
                routing_keys["lot"],
                routing_keys["bucket"],
                reply_offsets,
                self.reply,
                fields,
            )

        return messages.groupBy("bucket").applyInArrow(build_replies, MESSAGE_SCHEMA)

    def read(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode a batch's replies into codes and records."""
        records, offsets = _decode_messages(replies, self.reply)
        return (
            np.repeat(replies["bucket"].to_numpy() << 32, np.diff(offsets))
            | records["key"],
            records,
        )


def _encode_messages(
    batch_ids, bucket_ids, offsets: np.ndarray, dtype: np.dtype, fields: dict
) -> pa.Table:
    """Serialize records as byte planes (all first bytes, then all second bytes, etc.) for better compression."""
    records = np.empty(offsets[-1], dtype)
    for name, values in fields.items():
        records[name] = values
    planes = records.view(np.uint8).reshape(-1, dtype.itemsize).T
    compress = zstandard.ZstdCompressor(1).compress
    payloads = [
        compress(planes[:, start:stop].tobytes())
        for start, stop in pairwise(offsets.tolist())
    ]
    return pa.table(
        {
            "lot": batch_ids,
            "bucket": bucket_ids,
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, messages["records"].to_pylist()
    )
    parts = [
        np.frombuffer(planes, np.uint8).reshape(dtype.itemsize, -1).T
        for planes in decompressed
    ]
    records = np.ascontiguousarray(
        np.concatenate([np.zeros((0, dtype.itemsize), np.uint8), *parts])
    )
    return records.ravel().view(dtype), lengths_to_offsets(
        [len(part) for part in parts]
    )
