"""Probabilities of documents under a subword lattice model.

A word can be cut into pieces of an existing subword vocabulary in many ways. Each piece has a
probability, and a forward recursion in log space sums over all cuts, so any word, seen or not, has a
probability, and those of all words add up to one. Words seen in the learning documents also
have their share of it; the two are mixed by the share of words that were seen only once.

Documents come from classes, such as languages, with word counts of their own. A document draws its
words from a distribution of its own around that of its class, so a word that it has used before becomes
likelier. Both are summed out: a document's class isn't looked at when it is scored. Only word counts
matter then, not their order.

Documents are worked on in blocks. A block's distinct words go to the corpus-wide word table and
come back with their figures, so texts are read once and no task holds the word table.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.token_ids import default_tokenizer, remembered, token_ids
from kestrel.llm.words import EVERY_BYTE, many_span_hashes, span_hasher, texts_as_bytes, word_bounds
from kestrel.session import checkpoint_root
from kestrel.sources.tables import read_table

#: Text bytes of a block, or one longer text.
BLOCK_BYTES = 12_000_000
#: How firmly a document holds to the common distribution: as if it had seen so many words of it.
CONCENTRATION = 3000.0

#: Share of the whole corpus in the word distribution of a class.
COMMON_SHARE = 0.03

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Pieces that can occur in a lower-case word with a space before it, or are one byte.
_IN_WORDS = re.compile(rb" ?[^A-Z\t-\r ]+|.", re.S)


def _packed(values: np.ndarray | bytes) -> bytes:
    return pa.compress(values.tobytes() if isinstance(values, np.ndarray) else values, codec="zstd", asbytes=True)


def _unpacked(values: bytes, size: int) -> bytes:
    return pa.decompress(values, decompressed_size=size, codec="zstd", asbytes=True) if size else b""


def _blocks(classes: int):
    """Ids and words of each block: every text's words as ascending numbers in a list of distinct ones,
    and how often the learning texts of each class use these. Class -1 doesn't learn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in _blocks_of(batch, classes):
                yield pa.RecordBatch.from_arrays([pa.array([number]), *block], [
                    "block", "texts", "words", "bytes", "counts", "distinct", "learning"])
                number += 1
    return run


def _blocks_of(batch: pa.RecordBatch, classes: int) -> Iterator[list[pa.Array]]:
    for row, data, offsets in texts_as_bytes(batch.column(1), BLOCK_BYTES):
        data = _LOWER[data]
        starts, ends, firsts = word_bounds(data, offsets)
        texts = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        _, where, which, uses = np.unique(many_span_hashes(data, starts, ends), return_index=True, return_inverse=True, return_counts=True)
        common = np.argsort(-uses, kind="stable")  # small numbers for frequent words pack well
        rank = np.empty(len(common), np.int64)
        rank[common] = np.arange(len(common))
        tokens = np.sort(texts << 32 | rank[which])
        kinds = batch.column(2).slice(row, len(offsets) - 1).to_numpy()
        of = kinds[tokens >> 32]
        counts = np.bincount((of * len(common) + (tokens & 0xFFFFFFFF))[of >= 0], minlength=classes * len(common))
        raw = data.tobytes()
        words = b" ".join(raw[a:b] for a, b in zip(starts[where[common]].tolist(), ends[where[common]].tolist()))
        ids = batch.column(0).slice(row, len(kinds)).to_pylist()
        yield [pa.array([pickle.dumps((ids, np.diff(firsts), _packed((tokens & 0xFFFFFFFF).astype(np.uint32))))], pa.binary()),
               pa.array([_packed(words)], pa.binary()), pa.array([len(words)]), pa.array([_packed(counts.astype(np.int64))], pa.binary()),
               pa.array([len(common)]), pa.array([np.bincount(kinds[kinds >= 0], minlength=classes).tolist()], pa.list_(pa.int64()))]


def _words(classes: int):
    """A row for each distinct word of a block, with its count in each class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, size, counts, distinct in zip(*(column.to_pylist() for column in batch.columns)):
                if distinct:
                    by_class = np.frombuffer(_unpacked(counts, 8 * distinct * classes), np.int64).reshape(classes, distinct)
                    raw = _unpacked(words, size)
                    starts, ends, _ = word_bounds(data := np.frombuffer(raw, np.uint8), np.array([0, size]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(distinct, block)), pa.array(np.arange(distinct, dtype=np.int32)),
                         pa.array(many_span_hashes(data, starts, ends).view(np.int64)), pa.array(raw.split(b" "), pa.binary()), *map(pa.array, by_class)],
                        ["block", "number", "hash", "word", *(f"c{k}" for k in range(classes))])
    return run


def piece_bytes(tokenizer_file: str) -> dict[bytes, int]:
    """The bytes that each piece of a byte-level vocabulary stands for, and its id.

    In the file, bytes that aren't printable in Latin-1 are written as the characters from 256 on.
    """
    with open(tokenizer_file) as file:
        vocabulary = json.load(file)["model"]["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    return {bytes(byte_of[c] for c in piece): k for piece, k in vocabulary.items() if all(c in byte_of for c in piece)}


def _piece_counts(tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered(tokenizer_file)
        counts = np.zeros(len(known.sizes), np.int64)
        for batch in batches:
            words = pa.array([" " + w.decode("utf-8", "ignore") for w in batch.column(0).to_pylist()], pa.string())
            for _, texts in token_ids(words, known):
                counts += np.bincount(np.concatenate(texts), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "count"])
    return run


def piece_table(pieces: dict[bytes, int], counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sorted hashes of the pieces that words can hold, their natural log probabilities, and all lengths in bytes.

    Half a use is added to each piece."""
    kept = [p for p in pieces if _IN_WORDS.fullmatch(p)]
    weights = np.array([counts.get(pieces[p], 0) + 0.5 for p in kept])
    hashes = np.array([span_hasher(d, EVERY_BYTE)(np.array([0]), np.array([len(d)]))[0]
                       for p in kept for d in [np.frombuffer(p, np.uint8)]], np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.log(weights / weights.sum())[order], sorted({len(p) for p in kept})


def lattice_log(words: list[bytes], table: tuple[np.ndarray, np.ndarray, list[int]]) -> np.ndarray:
    """For each word, with a space before it, the log of the summed probability of all its cuts into pieces."""
    if not words:
        return np.zeros(0)
    hashes, logs, lengths = table
    order = sorted(range(len(words)), key=lambda k: -len(words[k]))
    sizes = np.array([len(words[k]) + 1 for k in order])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(b" " + words[k] for k in order), np.uint8)
    word = np.repeat(np.arange(len(words)), sizes)
    behind = np.repeat(begins + sizes, sizes) - np.arange(len(data))  # bytes from here to the word's end
    hasher = span_hasher(data, EVERY_BYTE)
    hits = []  # where pieces begin, their lengths and logs
    for n in lengths:
        long_enough = int(np.searchsorted(-sizes, -n, "right"))  # longer words come first
        at = np.flatnonzero(behind[:int(sizes[:long_enough].sum())] >= n)
        keys = hasher(at, at + n)
        found = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
        hit = hashes[found] == keys
        hits.append((at[hit], np.full(int(hit.sum()), n), logs[found[hit]]))
    at, length, log = map(np.concatenate, zip(*hits))
    # Pieces in the order of the place in the word where they end, then by word: each place sums over the pieces that end there.
    ends = (at - begins[word[at]] + length) * len(words) + word[at]
    by_end = np.argsort(ends, kind="stable")
    ends, log = ends[by_end], log[by_end]
    source = (at + word[at])[by_end]
    firsts = np.flatnonzero(np.diff(ends, prepend=-1))
    target = source[firsts] + length[by_end][firsts]
    steps = np.searchsorted(ends[firsts], np.arange(1, int(sizes[0]) + 2) * len(words)).tolist()
    bounds = np.append(firsts, len(ends))
    forward = np.full(len(data) + len(words), -np.inf)  # by word, then by the bytes behind
    own = begins + np.arange(len(words))
    forward[own] = 0
    for a, b in zip(steps, steps[1:]):
        if a < b:
            low, high = bounds[a], bounds[b]
            forward[target[a:b]] = np.logaddexp.reduceat(forward[source[low:high]] + log[low:high], firsts[a:b] - low)
    out = np.empty(len(words))
    out[order] = forward[own + sizes]
    return out


def _with_lattice(table: tuple[np.ndarray, np.ndarray, list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = lattice_log(batch.column(0).to_pylist(), table)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found)], [*batch.schema.names[1:], "lattice"])
    return run


def _log_sum(values: np.ndarray) -> np.ndarray:
    """log10 of the sum over the first axis of powers of 10."""
    most = values.max(0)
    return most + np.log10((10 ** (values - most)).sum(0))


def _scores(seen: np.ndarray, texts: np.ndarray, distinct: int, once: int, concentration: float):
    """Scores of blocks that arrive as rows: first the block itself, then its words in order.

    ``seen`` and ``texts`` are the words and learning texts of each class, ``distinct`` and ``once`` the numbers of
    different words and of those seen once."""
    words, ends = int(seen.sum()), int(texts.sum())
    new_share = once / words if 0 < once < words else 0.5
    total = words + ends
    base_total = total + 0.1 * (distinct + (ends > 0) + 1)
    end_share = (ends + 0.5) / (total + 1)
    class_share = np.log10((texts + 0.5) / (texts + 0.5).sum())

    def of_block(block: bytes, counts: np.ndarray, lattice: np.ndarray) -> pa.RecordBatch:
        ids, sizes, packed = pickle.loads(block)
        tokens = np.frombuffer(_unpacked(packed, 4 * int(sizes.sum())), np.uint32)
        texts_of = np.repeat(np.arange(len(sizes)), sizes)
        sums = lambda values: np.bincount(texts_of, values, len(sizes))
        # Equal words of a text are neighbours: number them from 0.
        first = np.ones(len(tokens), bool)
        first[1:] = (tokens[1:] != tokens[:-1]) | (texts_of[1:] != texts_of[:-1])
        runs = np.flatnonzero(first)
        before = np.arange(len(tokens)) - np.repeat(runs, np.diff(np.append(runs, len(tokens))))
        again = np.flatnonzero(before)
        all_ = counts.sum(0)
        by_class = []
        for k in range(len(counts)):
            known = (1 - COMMON_SHARE) * counts[k] / max(seen[k], 1) + COMMON_SHARE * all_ / max(words, 1)
            share = ((1 - new_share) * known + new_share * np.exp(lattice)) * (1 - end_share)
            # The lattice's probability of a long unseen word may be too small for a number that isn't a logarithm.
            log_share = np.where(all_ > 0, np.log10(np.where(all_ > 0, share, 1)), np.log10(new_share * (1 - end_share)) + lattice / np.log(10))
            drawn = np.log10(concentration) + log_share[tokens]
            drawn[again] = np.log10(concentration * share[tokens[again]] + before[again])
            by_class.append(sums(drawn) + class_share[k])
        room = np.concatenate([[0], np.cumsum(np.log10(concentration + np.arange(int(sizes.max(initial=0)) + 1)))])
        score = _log_sum(np.stack(by_class)) + np.log10(concentration * end_share) - room[sizes + 1]
        base = sums(np.log10((all_ + 0.1) / base_total)[tokens]) + np.log10((ends + 0.1) / base_total)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes + 1), pa.array((sums(all_[tokens] > 0) + (ends > 0)).astype(np.int64)),
             pa.array(np.full(len(sizes), total)), pa.array(base), pa.array(score)],
            ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, figures = None, []
        for batch in batches:
            values = np.stack([column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns[3:]])
            heads = np.flatnonzero(batch.column(1).to_numpy() < 0).tolist()
            for a, b in zip([0, *heads], [*heads, len(batch)]):
                if a < b and a in heads:
                    if block:
                        yield of_block(block, *_split(figures))
                    block = batch.column(2)[a].as_py()
                    figures = []
                    a += 1
                figures.append(values[:, a:b])
        if block:
            yield of_block(block, *_split(figures))
    return run


def _split(figures: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    joined = np.concatenate(figures, 1)
    return joined[:-1], joined[-1]


def score_texts(docs: DataFrame, learning: str, id_column: str = "doc_id", text_column: str = "text",
                class_column: str | None = None, most_classes: int = 8, tokenizer_file: str | None = None,
                concentration: float = CONCENTRATION) -> DataFrame:
    """One row (id, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    The model learns from the rows that the SQL condition ``learning`` holds for, with ``class_column`` as their
    classes: the most frequent ones, and one for all others and null. Tokens are a text's lower-case words and
    its end. ``score`` is the model's log10 probability of the text and ``base_score`` that of single words
    with 0.1 added to every count. Null and empty texts are an end alone; rows may repeat.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    tokenizer_file = tokenizer_file or default_tokenizer()
    learns = F.coalesce(F.expr(learning), F.lit(False))
    names = [] if class_column is None else [
        name for name, _ in docs.where(learns & F.col(class_column).isNotNull()).groupBy(F.col(class_column).cast("string")).count()
        .orderBy(F.desc("count"), F.col(class_column).cast("string")).limit(most_classes - 1).collect()]
    kind = F.lit(len(names))
    for k, name in enumerate(names):
        kind = F.when(F.col(class_column).cast("string") == name, k).otherwise(kind)
    classes = len(names) + 1
    counts = [f"c{k}" for k in range(classes)]
    longs = ", ".join(f"{c} long" for c in counts)
    blocks = (docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"), F.when(learns, kind).otherwise(-1))
              .mapInArrow(_blocks(classes), "block long, texts binary, words binary, bytes long, "
                                            "counts binary, distinct long, learning array<long>").checkpoint())
    words = (blocks.select("block", "words", "bytes", "counts", "distinct")
             .mapInArrow(_words(classes), f"block long, number int, hash long, word binary, {longs}"))
    table = words.groupBy("hash", "word").agg(*(F.sum(c).alias(c) for c in counts)).checkpoint()
    texts = np.array(blocks.agg(*(F.coalesce(F.sum(F.get("learning", F.lit(k))), F.lit(0)) for k in range(classes))).first())
    every = sum(map(F.col, counts))
    distinct, once, *seen = table.agg(F.count_if(every > 0), F.count_if(every == 1), *(F.coalesce(F.sum(c), F.lit(0)) for c in counts)).first()
    pieces = (table.where(every > 0).select("word").mapInArrow(_piece_counts(tokenizer_file), "piece long, count long")
              .groupBy("piece").agg(F.sum("count")).collect())  # at most one row per piece of the vocabulary
    weights = piece_table(piece_bytes(tokenizer_file), dict(map(tuple, pieces)))
    figures = table.select("word", "hash", *counts).mapInArrow(_with_lattice(weights), f"hash long, {longs}, lattice double")
    # The texts travel in one binary column: with lists in them, rows reach Python several times slower.
    rows = (words.select("block", "number", "hash").join(figures, "hash")
            .select("block", "number", F.lit(None).cast("binary").alias("texts"), *counts, "lattice")
            .unionAll(blocks.select("block", F.lit(-1), "texts", *(F.lit(0).cast("long") for _ in counts), F.lit(0.0))))
    found = (rows.repartition("block").sortWithinPartitions("block", "number")
             .mapInArrow(_scores(np.array(seen), texts, distinct, once, concentration),
                         "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
    return found.withColumnRenamed("id", id_column)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of all documents, learned from nine tenths of them with their languages as classes."""
    fold = "crc32(cast(doc_id as string)) % 10"
    return (score_texts(read_table(spark, sf_dir, "documents"), f"{fold} <> 0", class_column="lang")
            .withColumn("held_out", F.coalesce(F.expr(f"{fold} = 0"), F.lit(False))))
