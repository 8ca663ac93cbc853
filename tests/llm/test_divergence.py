import os
from pathlib import Path

import duckdb
import numpy as np
import pytest

from kestrel.llm import divergence
from kestrel.llm.divergence import QuadTree, document_source_divergence, share, source_divergence, together

SQL = Path(divergence.__file__).with_name("source_divergence.sql").read_text()


@pytest.mark.parametrize("density", [0, 0.02, 0.5])
def test_trees_followed_together_see_every_value_once(density):
    rng = np.random.default_rng(8)
    left, right = (rng.integers(1, 9, (n, 37)) * (rng.random((n, 37)) < density) for n in (5, 3))
    trees = [QuadTree(*np.nonzero(m), m[np.nonzero(m)], 6) for m in (left, right)]
    empty = np.zeros((5, 3), int)
    leaves = [tuple(map(int, leaf)) for part in together(*trees, (5, 3, 37), empty) for leaf in zip(*part)]
    assert sorted(leaves) == [(i, j, c, left[i, c], right[j, c]) for i in range(5) for j in range(3) for c in range(37) if left[i, c] or right[j, c]]
    assert (empty == 37 - ((left[:, None] > 0) | (right[None] > 0)).sum(2)).all()


def test_shares_are_exact_for_large_counts():
    count, total, terms = 10**14 + 7, 3 * 10**14 + 1, 10**6
    assert int(share(np.array([count]), np.array([total]), terms)[0]) == 1 + 10**9 * (count + 2) // (total + 2 * terms)


@pytest.mark.parametrize("tile", [(4096, 64), (50, 3)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_divergence_equals_its_sql(spark, monkeypatch, folder, tile):
    monkeypatch.setattr(divergence, "TILE_TERMS", tile[0])
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile[1])
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS FROM '{path}/documents.parquet'")
        assert sorted(map(tuple, document_source_divergence(spark, path).collect())) == sorted(db.sql(SQL).fetchall())


def test_odd_rows(spark):
    schema = "text string, lang string, source string, term string, count long, tiles int"
    rows = [(None, None, None), ("", "en", "a"), ("It IT é1é on", "en", "a"), ("it", "en", "b"), ("it", "en", "b"),
            ("on " * 50_000, "en", None), ("solo", "de", "a")]
    frame = lambda rows: spark.createDataFrame([(*r, "t", 1, 1) for r in rows], schema)
    found = {(r.lang, r.source, r.part, r.item): r.value for r in source_divergence(frame(rows), least_docs=2).collect()}
    assert found["en", "a", "pair", "b"] == found["en", "b", "pair", "a"] > 0 and found["en", "a", "pair", ""] > 0
    assert sorted(k for k in found if k[2] == "term") == [("en", "", "term", "on"), ("en", "a", "term", "it"), ("en", "b", "term", "it")]
    assert len(found) == 9
    assert not any(k[0] in ("", "de") for k in found)  # a source alone in its language has none to differ from
    few = source_divergence(frame([("a b", "x", "1"), ("c", "x", "2")]), least_docs=9).collect()
    assert sorted((r.source, r.item, r.value) for r in few) == [("1", "2", 0), ("2", "1", 0)]
    assert source_divergence(frame([])).count() == 0
