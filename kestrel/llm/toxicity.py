"""Toxicity scores from a weighted grammar of insults and threats.

Words become classes: insult, threat, target, negation, reported speech, other. Three finite-state
transducers then read a clause: one marks what is negated, one what is reported, one weighs
insults and threats by whether somebody is addressed. They are composed into one machine, so a
clause is scored in a single pass, and "you are an idiot" counts for more than "he never said idiot".

Insults are a short list and word stems learned from labelled texts. The weights of a text's clauses
become a probability by a logistic curve fitted on the same labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import shingle_sets, span_hasher, texts_as_bytes, word_bounds
from kestrel.session import checkpoint_root
from kestrel.sources.tables import read_table

#: Word stems that insult, in English, German, French and Spanish.
INSULTS = ("idiot stupid moron loser pathetic worthless disgusting scum trash clown imbecile dumbass bastard "
           "dummkopf trottel arschloch abschaum versager connard crétin ordure abruti "
           "idiota estúpido imbécil cabrón escoria gilipollas").split()
#: Word stems that threaten.
THREATS = ("kill murder strangle töte umbringen verprügel tuer tuerai égorge matar mataré degollar").split()
#: Words that address or point at somebody.
TARGETS = "you your you're he she they him her them du dich ihr euch sie er tu toi vous il elle ils tú te usted él ella ellos".split()
NEGATIONS = "not no never don't isn't aren't nicht kein keine nie niemals ne pas jamais nunca jamás".split()
REPORTS = "said says called quoted wrote sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió".split()

Arcs = dict[tuple[int, str], tuple[int, str, float]]


def negation(reach: int = 3) -> Arcs:
    """Insults (i) and threats (h) up to ``reach`` words after a negation become j and k."""
    arcs: Arcs = {}
    for state in range(reach + 1):
        for symbol in "otnrih":
            marked = {"i": "j", "h": "k"}.get(symbol, symbol) if state else symbol
            arcs[state, symbol] = (reach if symbol == "n" else max(state - 1, 0), marked, 0.0)
    return arcs


def reported_speech() -> Arcs:
    """What follows a verb of saying in the clause is reported: q for insults, p for threats."""
    arcs: Arcs = {}
    for symbol in "otnrihjk":
        arcs[0, symbol] = (int(symbol == "r"), symbol, 0.0)
        arcs[1, symbol] = (1, {"i": "q", "j": "q", "h": "p", "k": "p"}.get(symbol, symbol), 0.0)
    return arcs


def weighing() -> Arcs:
    """Weights of insults and threats; state 1 follows a target, 2 an insult and 3 a threat without one."""
    alone = {"i": 1.0, "j": 0.1, "q": 0.3, "h": 0.1, "k": 0.0, "p": 0.1}
    aimed = alone | {"i": 1.6, "h": 1.5}
    arcs: Arcs = {}
    for state in range(4):
        for symbol in "otnrihjkqp":
            weight = (aimed if state == 1 else alone).get(symbol, 0.0)
            after = state
            if symbol == "t":
                weight, after = {2: 0.6, 3: 1.4}.get(state, 0.0), 1
            elif state != 1 and symbol in "ih":
                after = 2 if symbol == "i" else 3
            arcs[state, symbol] = (after, symbol, weight)
    return arcs


def compose(first: Arcs, second: Arcs) -> Arcs:
    """The transducer that reads with ``first`` and passes its output on to ``second``."""
    numbers, todo, arcs = {(0, 0): 0}, [(0, 0)], {}
    while todo:
        a, b = pair = todo.pop()
        for (state, symbol), (next_a, between, weight) in first.items():
            if state == a:
                next_b, output, more = second[b, between]
                if (next_a, next_b) not in numbers:
                    numbers[next_a, next_b] = len(numbers)
                    todo.append((next_a, next_b))
                arcs[numbers[pair], symbol] = (numbers[next_a, next_b], output, weight + more)
    return arcs


GRAMMAR = compose(compose(negation(), reported_speech()), weighing())


def clause_weight(classes: str) -> float:
    """The weight that the grammar gives a clause, a string of word classes."""
    state, total = 0, 0.0
    for symbol in classes:
        state, _, weight = GRAMMAR[state, symbol]
        total += weight
    return total


# Anything but letters, digits, apostrophes and bytes of other characters separates words.
_SEPARATOR = np.array([not (b >= 128 or chr(b).isalnum() or chr(b) == "'") for b in range(256)])
_CLAUSE_END = np.isin(np.arange(256), [ord(c) for c in ".!?;:\n"])


def _hashes(words: list[str]) -> np.ndarray:
    """The sorted hashes of some words."""
    out = [np.frombuffer(w.encode(), np.uint8) for w in words]
    return np.sort(np.array([span_hasher(w)(np.array([0]), np.array([len(w)]))[0] for w in out], np.uint64))


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def clause_scorer(learned: list[str]):
    """A function from a text column to the summed clause weights, matched clauses and words of each text."""
    stems: dict[str, dict[int, np.ndarray]] = {}
    for symbol, words in (("h", THREATS), ("i", sorted({*INSULTS, *learned}))):
        sizes = {len(w.encode()) for w in words}
        stems[symbol] = {n: _hashes([w for w in words if len(w.encode()) == n]) for n in sizes}
    whole = {"t": _hashes(TARGETS), "n": _hashes(NEGATIONS), "r": _hashes(REPORTS)}

    def score(column: pa.Array) -> np.ndarray:
        out = np.zeros((len(column), 3))
        for row, data, offsets in texts_as_bytes(column):
            starts, ends, firsts = word_bounds(data, offsets, _SEPARATOR)
            out[row:row + len(offsets) - 1, 2] = np.diff(firsts)
            hashes = span_hasher(data)
            classes = np.full(len(starts), "o", "U1")
            for symbol, by_size in stems.items():
                for n, table in by_size.items():
                    long = np.flatnonzero(ends - starts >= n)
                    classes[long[_among(hashes(starts[long], starts[long] + n), table)]] = symbol
            matched = np.flatnonzero(classes != "o")
            if not len(matched):
                continue
            stops = np.concatenate([[0], np.cumsum(_CLAUSE_END[data])])
            clauses = stops[starts] + np.searchsorted(offsets[1:], starts, "right")  # a new text also begins a clause
            for clause in np.unique(clauses[matched]):
                a, b = np.searchsorted(clauses, [clause, clause + 1])
                own = hashes(starts[a:b], ends[a:b])
                kinds = classes[a:b]
                for symbol, table in whole.items():
                    kinds[(kinds == "o") & _among(own, table)] = symbol
                text = row + np.searchsorted(firsts, a, "right") - 1
                out[text, 0] += clause_weight("".join(kinds))
                out[text, 1] += 1
        return out
    return score


def _features(scores: np.ndarray) -> np.ndarray:
    weight, _, words = scores.T
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / np.maximum(words, 1))], 1)


#: Intercept, weight of the sum and of the density of clause weights, used as they are without labelled texts.
PRIOR = np.array([-3.0, 2.0, 1.0])


def fit_curve(features: np.ndarray, toxic: np.ndarray, strength: float = 0.3) -> np.ndarray:
    """Logistic weights by Newton's method, held near ``PRIOR``."""
    weights = PRIOR.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (p - toxic) + strength * (weights - PRIOR)
        bend = (features * (p * (1 - p))[:, None]).T @ features + strength * np.eye(len(PRIOR))
        step = np.linalg.solve(bend, slope)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


def _with_leading_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for _, some in shingle_sets(batch.column(1), 5) for s in some]
        leads = [pa.array([int(f(s)) & (2**63 - 1) if len(s) else k for k, s in enumerate(sets)]) for f in (np.min, np.max)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *leads], ["toxic", "text", "lead1", "lead2"])


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(re.findall(r"[^\W\d_]{4,20}", text.lower()))
            counts[toxic].update(words | {w[:n] for w in words for n in (4, 5, 6)})
    stems = list(counts[0] | counts[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)], ["stem", "clean", "toxic"])


def most_telling(found: dict[str, int]) -> list[str]:
    """Of stems that begin alike, with their numbers of texts, the longest that stands for nearly
    all texts of the shortest: "pathetic" rather than "path", but "lowe" rather than every word with it."""
    stems, left = [], dict(found)
    while left:
        short = min(left, key=lambda s: (len(s), s))
        alike = {s: left.pop(s) for s in list(left) if s.startswith(short)}
        stems.append(max((s for s, n in alike.items() if n >= 0.95 * alike[short]), key=lambda s: (len(s), s)))
    return stems


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", sample_rows: int = 20_000, most_stems: int = 1000) -> tuple[list[str], np.ndarray]:
    """Insulting stems and curve weights from at most ``sample_rows`` labelled texts.

    Near copies in the sample count once. A stem is learned if nine in ten of the texts that hold
    it are toxic and their number makes chance unlikely; the ``most_stems`` surest ones are kept.
    """
    checkpoint_root(docs.sparkSession)
    sample = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
             .where("text is not null").join(F.broadcast(sample), "id")  # at most sample_rows ids
             .select("toxic", "text").mapInArrow(_with_leading_shingles, "toxic int, text string, lead1 long, lead2 long")
             .dropDuplicates(["lead1"]).dropDuplicates(["lead2"]).select("toxic", "text").checkpoint())
    sizes = {toxic: n for toxic, n in texts.groupBy("toxic").count().collect()}
    rate = lambda count, toxic: (F.col(count) + 0.5) / (sizes.get(toxic, 0) + 1)
    doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    found = {r.stem: r.toxic for r in texts.mapInArrow(_stem_counts, "stem string, clean long, toxic long")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where("toxic > 9 * clean").withColumn("sure", F.log(rate("toxic", 1) / rate("clean", 0)) - 3 * doubt)
             .where("sure > 1").orderBy(F.desc("sure"), "stem").limit(most_stems).collect()}
    stems = most_telling(found)
    scorer = clause_scorer(stems)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, scorer(batch.column(1)).T)], ["toxic", "w", "c", "n"])
    rows = np.array(texts.mapInArrow(scored, "toxic int, w double, c double, n double").collect(), float).reshape(-1, 4)
    return stems, fit_curve(_features(rows[:, 1:]), rows[:, 0])


def score_texts(docs: DataFrame, model: tuple[list[str], np.ndarray], id_column: str = "doc_id",
                text_column: str = "text", threshold: float = 0.3) -> DataFrame:
    """One row (id, score, predicted, clauses) per row of ``docs``.

    ``clauses`` counts those with an insult or threat. A null or empty text has none and gets the
    curve's lowest score. Nothing but the text enters the score; rows and ids may repeat or be null.
    """
    stems, weights = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = clause_scorer(stems)
        for batch in batches:
            found = scorer(batch.column(1))
            p = 1 / (1 + np.exp(-_features(found) @ weights))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(p), pa.array((p >= threshold).astype(np.int32)), pa.array(found[:, 1].astype(np.int64))],
                [id_column, "score", "predicted", "clauses"])
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column), F.col(text_column).cast("string"))
            .mapInArrow(run, f"`{id_column}` {kind}, score double, predicted int, clauses long"))


def without_toxic(docs: DataFrame, model: tuple[list[str], np.ndarray], text_column: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below ``threshold``."""
    stems, weights = model
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = clause_scorer(stems)
        for batch in batches:
            p = 1 / (1 + np.exp(-_features(scorer(batch.column(at))) @ weights))
            yield batch.filter(pa.array(p < threshold))
    return docs.mapInArrow(run, docs.schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of the ids, kept apart from learning."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return (score_texts(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted", "clauses"))
