import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kestrel.llm.packing import pack_texts, plan_sequences
from kestrel.llm.sharding import communication_matrix, hypergeometric, shuffled_shards
from kestrel.llm import token_ids as token_ids_module
from kestrel.llm.token_ids import WordIds, default_tokenizer, token_ids

TRICKY = ["", None, " ", "a", " a ", "a\n\nb  c\t d", "ü ö  é", "x  b", "x   b　 c", "it's I'll <|endoftext|> no<|endoftext|>",
          "\x1c a \x1f  b", "中文 字  符\r\n\r\n再", "1 22 333  4", "trailing  ", "very " * 3000]


@pytest.mark.parametrize("most_bytes", [0, 3000, 32_000_000])
@pytest.mark.parametrize("slice_bytes", [20, 1_000_000])
def test_ids_are_the_tokenizers(monkeypatch, slice_bytes, most_bytes):
    monkeypatch.setattr(token_ids_module, "MOST_BYTES", most_bytes)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    words = WordIds(tokenizer)
    for _ in range(2):  # the second time from memory
        found = [ids.tolist() for _, some in token_ids(pa.array(TRICKY), words, slice_bytes) for ids in some]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TRICKY]


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_every_piece_and_waste_little(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, 3000) if seed % 2 else np.clip(rng.lognormal(2.5, 1, 3000).astype(int), 1, 100)
    counts = np.bincount(lengths, minlength=101)
    plan = plan_sequences(counts, 100)
    used = np.zeros(101, int)
    for held, times in plan:
        assert sum(held) <= 100
        np.add.at(used, list(held), times)
    assert (used == counts).all()
    least = max(-(-int(lengths.sum()) // 100), int((lengths > 50).sum()))
    assert sum(times for _, times in plan) <= 1.02 * least + 1


def test_a_gap_is_filled_before_the_next_one():
    plan = plan_sequences(np.bincount([61, 61, 19, 19, 12, 12, 12], minlength=101), 100)
    assert sorted(plan) == [((61, 12, 12, 12), 1), ((61, 19, 19), 1)]


def test_packed_pieces_rebuild_the_documents(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = pack_texts(odd_docs, capacity=64).toPandas()
    ends: dict[int, int] = {}
    for p in pieces.sort_values(["sequence_id", "offset"]).itertuples():
        assert p.offset == ends.get(p.sequence_id, 0) and p.offset + p.length <= 64
        ends[p.sequence_id] = p.offset + p.length
    for row in odd_docs.where("doc_id <> 5").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = pieces[pieces.doc_id == row.doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 64).all() and list(own.piece) == list(range(-(-len(ids) // 64)))
        assert all(zlib.crc32(ids[p.start:p.start + p.length]) == p.ids_crc32 for p in own.itertuples())
    assert pack_texts(no_docs).count() == 0


def test_draws_follow_the_hypergeometric_law():
    rng = random.Random(1)
    drawn = np.array([hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert abs(drawn.mean() - 6) < 0.05 and abs(drawn.var() - 20 * .3 * .7 * 80 / 99) < 0.12
    matrix = np.array(communication_matrix([5, 0, 1000, 37], 7))
    assert matrix.sum(1).tolist() == [5, 0, 1000, 37] and np.ptp(matrix.sum(0)) <= 1


def test_shards_are_exact_and_gapless(spark, odd_docs, no_docs):
    for docs, shards in ((odd_docs, 5), (odd_docs, 40), (spark.range(5000).selectExpr("id as doc_id", "string(id) as text"), 7)):
        rows = shuffled_shards(docs, shards).toPandas()
        sizes = rows.groupby("shard").slot.agg(lambda slots: sorted(slots) == list(range(len(slots))))
        counts = np.bincount(rows["shard"], minlength=shards)
        assert sizes.all() and np.ptp(counts) <= 1 and len(rows) == docs.count()
    assert shuffled_shards(no_docs).count() == 0
