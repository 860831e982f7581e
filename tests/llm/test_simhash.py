import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from regsift.llm.simhash import (
    find_connecting_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import make_edge_case_rows, documents, words
from tests.support import make_df, reference_connected_components


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def components(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def brute_force_simhash_groups(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    component_ids = components({fingerprint for _, fingerprint in hashed_rows})
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(row for row in hashed_rows if row[0] is not None):
        min_doc_ids.setdefault(component_ids[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(component_ids[fingerprint]))
        for doc_id, fingerprint in hashed_rows
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = make_edge_case_rows()
    assert Counter(
        map(tuple, find_near_duplicate_groups(documents(spark, rows)).collect())
    ) == Counter(brute_force_simhash_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "without any id or likeness"),
        (None, "without any id or likeness"),
    ]
    expected = brute_force_simhash_groups(rows)
    component_ids = components({fingerprint for _, fingerprint, _ in expected})
    deduped = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(
        (component_ids[reference_simhash(row.text)], row.doc_id) for row in deduped
    ) == Counter(
        {
            (component_ids[fingerprint], min_doc_id)
            for _, fingerprint, min_doc_id in expected
        }
    )


@pytest.mark.parametrize(
    ("distance", "cell_limit"), [(3, 1024), (3, 12), (0, 12), (5, 40)]
)
def test_connected_components_match_brute_force_for_plain_refined_and_tiled_cells(
    spark, distance, cell_limit
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    # These fingerprints have identical per-segment bit counts, so no grid can partition them into separate cells.
    swaps = [rng.sample(range(8), rng.randint(0, 8)) for _ in range(70)]
    values += [
        0x5555555555555555 ^ sum(3 << 2 * segment for segment in segments)
        for segments in swaps
    ]
    fingerprints = set(map(signed, values))
    df = make_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = list(map(tuple, find_connecting_edges(df, distance, cell_limit).collect()))
    assert reference_connected_components(fingerprints, edges) == components(
        fingerprints, distance
    )
