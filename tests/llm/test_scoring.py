import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import lattice_model, toxicity
from kestrel.llm.nearest import nearest_neighbours
from kestrel.sources.tables import read_table


def test_clauses_weigh_more_when_aimed_and_less_when_negated_or_reported():
    weight = toxicity.clause_weight
    assert weight("otooi") == weight("it") > weight("i") > weight("roi") > weight("noi") > weight("ooo") == 0
    assert weight("th") > 1 > weight("h")


def test_most_telling_stems():
    found = {"path": 90, "pathetic": 90, "fool": 50, "foolish": 20, "fools": 15}
    assert sorted(toxicity.most_telling(found)) == ["fool", "pathetic"]


def test_toxicity_holds_on_texts_kept_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_table(spark, folder, "labels").toPandas().set_index("doc_id").toxic
    scores = toxicity.document_toxicity(spark, folder).toPandas().set_index("doc_id")
    apart = scores[scores.held_out].join(labels, how="inner")
    assert scores.score.between(0, 1).all()
    assert (apart.predicted == apart.toxic).mean() > 0.95
    assert apart.predicted[apart.toxic == 0].mean() < 0.02


def test_odd_texts_get_a_toxicity(spark, odd_docs, no_docs):
    model = toxicity.fit(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model[0] == [] and np.allclose(model[1], toxicity.PRIOR)
    assert {r.predicted for r in toxicity.score_texts(odd_docs, model).collect()} == {0}
    insult = spark.createDataFrame([(1, "You are an IDIOT."), (2, "Good morning."), (2, None)], "doc_id long, text string")  # made up for the test
    assert [r.doc_id for r in toxicity.without_toxic(insult, model).collect()] == [2, 2]


def test_lattice_sums_over_all_cuts():
    pieces = {b" ": 0, b"a": 1, b"b": 2, b"ab": 3, b" a": 4, b" ab": 5}
    counts = {0: 5, 1: 3, 2: 2, 3: 7, 4: 1, 5: 4}
    share = {p: (counts[k] + 0.5) / sum(c + 0.5 for c in counts.values()) for p, k in pieces.items()}

    def total(text):
        return sum(share[p] * total(text[len(p):]) for p in pieces if text.startswith(p)) if text else 1.0

    words = [b"ab", b"a", b"babab", b"abab"]
    found = lattice_model.lattice_log(words, lattice_model.piece_table(pieces, counts))
    assert np.allclose(found, [math.log(total(b" " + w)) for w in words])


def test_long_and_unused_pieces_take_part_in_the_lattice():
    pieces = {b" ": 0, b"a": 1, b"b": 2, b" abababab": 3, b"b" * 40: 4, b"ba": 5, b"Ab": 6, b"a b": 7}
    counts = {0: 5, 1: 3, 2: 2, 3: 7, 4: 6, 6: 100, 7: 100}
    share = {p: counts.get(k, 0) + 0.5 for p, k in pieces.items() if k < 6}  # lower-case words hold no others
    share = {p: s / sum(share.values()) for p, s in share.items()}

    def total(text):
        ways = [1.0]
        for end in range(1, len(text) + 1):
            ways.append(sum(ways[end - len(p)] * s for p, s in share.items() if text[:end].endswith(p)))
        return ways[-1]

    words = [b"ababababab", b"b" * 45, b"ab", b"a"]
    found = lattice_model.lattice_log(words, lattice_model.piece_table(pieces, counts))
    assert np.allclose(found, [math.log(total(b" " + w)) for w in words])


def test_base_scores_and_counts_are_exact(spark, odd_docs):
    rows = {r.doc_id: r for r in lattice_model.score_texts(odd_docs.where("doc_id is not null"), "doc_id <= 5", class_column="id").collect()}
    texts = [(r.doc_id, [*filter(None, re.split(r"[ \t-\r]+", (r.text or "").lower())), "\n"]) for r in odd_docs.collect() if r.doc_id]
    known = Counter(w for i, words in texts if i <= 5 for w in words)
    total, distinct = sum(known.values()), len(known)
    for i, words in texts:
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert rows[i].n_tokens == len(words) and rows[i].n_known == sum(w in known for w in words) and rows[i].train_tokens == total
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and -math.inf < rows[i].score < 0


def test_model_beats_single_words_on_documents_kept_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = lattice_model.document_likelihoods(spark, folder).toPandas()
    apart = rows[rows.held_out]
    assert apart.score.sum() > apart.base_score.sum()
    assert all(held == (zlib.crc32(str(i).encode()) % 10 == 0) for i, held in zip(rows.doc_id, rows.held_out))


@pytest.mark.parametrize("copies", [0, 500])
def test_neighbours_are_those_of_brute_force(spark, copies):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 24))
    vectors[:copies] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    bad = [(2000, None), (2020, [0.0] * 24), (2040, [math.nan] * 24), (2060, [None] * 24), (2080, [math.inf] * 24), (2100, []), (None, [1.0] * 24)]
    found = nearest_neighbours(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(1)
        best = [k for k in np.lexsort((np.arange(1500), -scores)) if k != query][:20]
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 21)) and np.allclose(own.score, scores[own.vec_id])
        hits += len({*best} & {*own.vec_id})
    assert found.query_id.nunique() == 75 and hits >= 0.98 * 75 * 20


def test_few_vectors_have_few_neighbours(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.score) for r in nearest_neighbours(vectors, "vec_id = 0").orderBy("rank").collect()] == [(1, 0.5), (2, 0.5)]
    assert nearest_neighbours(vectors.limit(0), "vec_id = 0").count() == 0
