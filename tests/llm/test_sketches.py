import random
import re

import numpy as np
import pytest

from kestrel.llm import setsketch
from kestrel.llm.setsketch import estimate, registers, similar_texts


def groups(texts: dict[int, str]) -> dict[int, int]:
    """The least id that each text reaches over links, by comparing all pairs."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t.lower()) for k, t in texts.items()}
    sets = {k: {tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()) for k, w in words.items()}
    least = {k: k for k in texts}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((least[a], least[b]))
                least = {k: low if v == high else v for k, v in least.items()}
    return least


def test_merged_registers_are_those_of_the_union():
    rng = np.random.default_rng(2)
    a, b = (np.unique(rng.integers(0, 2**63, 500, dtype=np.uint64)) for _ in range(2))
    one, other, both = registers([a, b, np.union1d(a, b)])
    assert (np.maximum(one, other) == both).all()


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.85])
def test_estimates_are_near_the_true_similarity(similarity):
    rng = np.random.default_rng(3)
    shared, found = int(4000 * similarity / (1 + similarity)), []
    for _ in range(40):
        pool = rng.integers(0, 2**63, 4000, dtype=np.uint64)
        a, b = registers([pool[:1000], pool[1000 - shared // 2:3000 - shared // 2 - 1000]])
        found.append(estimate(1000, np.array([1000]), np.array([(a > b).sum()]), np.array([(a < b).sum()]))[0][0])
    assert abs(np.mean(found) - similarity) < 0.03


@pytest.mark.parametrize("block", [2000, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(setsketch, "BLOCK_SETS", block)
    rng = random.Random(5)
    texts = {}
    for group in range(12):
        base = [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(rng.choice([2, 8, 60, 200]))]
        for _ in range(rng.choice([1, 3, 25])):
            own = [w if rng.random() > 0.012 * rng.choice([0, 1, 4]) else "new" + str(rng.randrange(99)) for w in base]
            texts[len(texts)] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = similar_texts(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(odd_docs, no_docs):
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in similar_texts(odd_docs).collect())
    assert len(found) == odd_docs.count()
    by_id = {r[0]: r for r in found}
    assert by_id[2][1:] == (0, 2, True) and by_id[7][2] == 4 and by_id[6][2] == 5 and by_id[5][3]
    assert similar_texts(no_docs).count() == 0
