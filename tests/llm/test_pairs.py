import random
from itertools import combinations

from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.decontamination import shared_passages, without_passages
from kestrel.llm.jaccard_join import one_of_each, similar_texts


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_components_are_those_of_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"v{k}" for k in range(300)]
    texts = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 6, 30, 90]))]
        for _ in range(rng.randint(1, 14)):
            own = list(base)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(" ".join(own))
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    sets = [shingles(t) for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs).collect()}
    assert found == {i: (len(sets[i]), root(i)) for i in range(len(texts))}


def test_odd_texts_have_defined_components(odd_docs, no_docs):
    rows = similar_texts(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id}
    assert found[1] == (0, 1) and found[2] == (0, 2) and found[3] == (0, 3)
    assert found[4] == (1, 4) and found[7] == (1, 4)
    assert found[5][1] == found[6][1] == 5 and found[9] == (1, 9)
    kept = one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 2, 3, 4, 5, 8, 9]
    text = " ".join(f"w{k}" for k in range(40))
    repeated = odd_docs.sparkSession.createDataFrame([(1, text), (2, "quite another text"), (2, text + " x"), (None, text)], "doc_id long, text string")
    assert sorted(map(tuple, one_of_each(repeated).collect())) == [(1, text), (2, "quite another text")]
    assert similar_texts(no_docs).count() == one_of_each(no_docs).count() == 0


def test_long_chains_become_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(1, 61)} | {100: 99}


def test_passages_are_found_despite_replaced_words(spark, odd_docs, no_docs):
    item = [f"q{k}" for k in range(30)]
    changed = list(item)
    changed[9] = changed[22] = "other"
    filler = [f"f{k}" for k in range(200)]
    docs = spark.createDataFrame([
        (1, " ".join(filler[:50] + item + filler[50:])), (2, " ".join(filler[:7] + changed)), (3, " ".join(filler)),
        (4, " ".join(filler[:9] + item[:8] + filler[9:])), (5, " ".join(item[12:] + filler)), (5, " ".join(item[12:] + filler))],
        "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item).upper()), (2, None), (3, "too short"), (None, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.at_word, r.compared, r.equal) for r in shared_passages(docs, items).collect()}
    assert found == {(1, 1): (50, 30, 30), (2, 1): (7, 30, 28), (5, 1): (-12, 18, 18)}
    assert sorted(r.doc_id for r in without_passages(docs, items).collect()) == [3, 4]
    assert without_passages(odd_docs, items).count() == odd_docs.count()
    assert shared_passages(no_docs, items).count() == 0


def test_every_allowed_replacement_is_found_at_every_place(spark):
    items, docs = [], []
    for size in range(9, 17):
        item = [f"i{size}w{k}" for k in range(size)]
        items.append((size, " ".join(item)))
        for count in range(3 if size >= 13 else 2):
            for places in combinations(range(size), count):
                for before in range(3):
                    text = ["before"] * before + ["other" if k in places else word for k, word in enumerate(item)] + ["after"] * 2
                    docs.append((len(docs), size, " ".join(text)))
    found = shared_passages(spark.createDataFrame(docs, "doc_id long, size int, text string"),
                            spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, size) for i, size, _ in docs}


def test_passages_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(4))
    items = [[word() for _ in range(rng.choice([4, 5, 8, 9, 13, 30]))] for _ in range(25)]
    texts = []
    for _ in range(120):
        text = [word() for _ in range(rng.randrange(30))]
        if rng.random() < 0.7:
            item = [w if rng.random() > 0.07 else "other" for w in rng.choice(items)]
            text[len(text) // 2:len(text) // 2] = item
        texts.append(rng.choice(["", "\n", " "]) + rng.choice([" ", "\r\n"]).join(text) + rng.choice(["", "\n"]))

    def share(text: list[str], item: list[str]) -> bool:
        if len(item) < 9:
            return len(item) >= 5 and any(text[a:a + len(item)] == item for a in range(len(text)))
        for at in range(-len(item), len(text)):
            same = [text[at + k] == w for k, w in enumerate(item) if 0 <= at + k < len(text)]
            width = min(13, len(item))
            if any(sum(same[a:a + width]) * 13 >= 11 * width for a in range(len(same) - width + 1)):
                return True
        return False
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([(k, rng.choice(["", " \n"]) + " ".join(i) + "\n") for k, i in enumerate(items)], "item_id long, text string")
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if share(text.split(), item)}
    assert {(r.doc_id, r.item_id) for r in shared_passages(docs, table).collect()} == want and want
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert without_passages(unnamed, table).count() == len(texts) - len({d for d, _ in want})
    assert without_passages(docs, table.limit(0)).count() == len(texts)
