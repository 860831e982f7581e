import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from regsift.llm.mixing import MixTarget, choose_exponent, mix_sources
from tests.llm.support import documents, random_text, words
from tests.support import to_multiset


def expected_weights(sizes, target):
    exponent = choose_exponent(Counter(sizes), target)
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def test_exponent_achieves_target_entropy():
    weights = expected_weights(
        [9000, 400, 400, 200], MixTarget(evenness=0.7, max_epochs=100)
    )
    assert -sum(weight * math.log(weight) for weight in weights) == pytest.approx(
        0.7 * math.log(4)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = expected_weights(
        [9000, 400, 400, 200], MixTarget(evenness=1, max_epochs=6, size=2)
    )
    assert 2 * 10_000 * weights[-1] / 200 == pytest.approx(6)


@pytest.mark.parametrize("sizes", [{7: 1}, {100: 3, 110: 1}])
def test_balanced_corpus_is_not_reweighted(sizes):
    assert choose_exponent(sizes, MixTarget()) == 1


def test_rejects_target_size_above_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(max_epochs=2, size=3)


def test_each_source_fills_token_budget_with_full_epochs_first(spark):
    rng = random.Random(8)
    target = MixTarget(evenness=0.9, max_epochs=10)
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 25
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 40)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs = documents(
        spark, [*rows, (2000, None, "en", "web"), (2001, " ", "en", "silent")]
    )
    mixed = mix_sources(docs, target)
    sampled = sorted(mixed.collect(), key=lambda row: row.position)
    sizes = Counter(source for _, text, _, source in rows for _ in words(text))
    assert {row.source for row in sampled} == set(sizes)
    for source, weight in zip(sizes, expected_weights(list(sizes.values()), target)):
        source_rows, budget = [row for row in sampled if row.source == source], round(
            weight * sizes.total()
        )
        offsets = list(
            accumulate((len(words(row.text)) for row in source_rows), initial=0)
        )
        assert [round(row.position * budget) for row in source_rows] == offsets[:-1]
        assert offsets[-2] < budget <= offsets[-1]
        assert [row.epoch for row in source_rows] == [
            i // sources.count(source) for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    epoch0_ids, epoch1_ids = (
        [row.doc_id for row in sampled if (row.source, row.epoch) == ("books", epoch)]
        for epoch in (0, 1)
    )
    assert epoch0_ids != epoch1_ids and sorted(epoch0_ids) == sorted(epoch1_ids)
    assert to_multiset(mix_sources(docs.repartition(5), target)) == to_multiset(mixed)


def test_duplicate_and_null_id_rows_count_as_documents(spark):
    docs = documents(spark, [(1, "a b")] * 6 + [(None, "c d")] * 4)
    mixed = mix_sources(docs, MixTarget(size=2), tokens=F.length("text"))
    assert to_multiset(mixed.select("doc_id", "n_tokens")) == {(1, 3): 12, (None, 3): 8}
