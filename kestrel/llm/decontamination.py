"""Finds passages of test items in documents by spaced seeds, tolerating replaced words.

A seed hashes some words of a window and ignores the others, so a replaced word spoils only the
seeds that look at it. Items and documents are hashed at every word: wherever up to two words of
thirteen are replaced, or one of nine to twelve, some seed looks at none of them. Around each shared
seed item and document are compared word by word. All of it is built-in expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

#: Which words of a window a seed looks at. No choice of replaced words that a passage may have spoils both everywhere.
MASKS = ("1101111", "111010011")
#: Words of the shortest item that these masks find; shorter ones are looked for as a whole.
SHORTEST = 9
#: Seeds of test items are sent to every task up to this many (about 40 MB); more are joined by shuffling.
BROADCAST_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[ \t\n\x0B\f\r]+"), "")


def _once(column: Column) -> Column:
    """The column as a one-row explosion: filters above can't move below it and compute it again per element."""
    return F.explode(F.array(column))


def _seeds(words: str, lengths: list[int], item: bool = False) -> Column:
    """Position and hash of every seed; ``lengths`` are those of short items, which have one seed of all their words."""
    def of(mask: str) -> Column:
        looked_at = [k for k, c in enumerate(mask) if c == "1"]
        seeds = F.transform(
            F.sequence(F.lit(0), F.size(words) - len(mask)),
            lambda at: F.struct(at.alias("at"), F.xxhash64(F.lit(mask), *(F.get(words, at + k) for k in looked_at)).alias("seed")))
        fits = F.size(words) >= len(mask)
        if item:
            fits &= (F.size(words) == len(mask)) if mask not in MASKS else (F.size(words) >= SHORTEST)
        return F.coalesce(F.when(fits, seeds), F.array())
    return F.concat(*(of(mask) for mask in (*MASKS, *("1" * length for length in lengths))))


def shared_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text", window: int = 13,
                    least: int = 11, shortest: int = 5) -> DataFrame:
    """One row (id, item, at_word, compared, equal) per document and test item that share a passage.

    They do if, laid side by side, ``least`` of some ``window`` consecutive words are equal; of an
    item with fewer words, the same share of all. Words are runs of anything but white space, in lower case.
    ``at_word`` is where the item's first word falls in the document (negative if cut off), ``compared`` counts
    the item's words that fall inside, ``equal`` the equal ones. Items of fewer than nine words are only found unchanged, those of fewer than
    ``shortest`` not at all. Null and empty texts share nothing; a null id of a document or item has no row. Repeated rows count once.
    """
    items = (items.where(F.col(item_column).isNotNull())
             .select(F.col(item_column).alias("item"), _words(F.col(item_text_column)).alias("item_words"))
             .where(F.size("item_words") >= max(shortest, 1)).distinct())
    lengths = [r[0] for r in items.select(F.size("item_words").alias("n")).where(F.col("n") < SHORTEST).distinct().orderBy("n").collect()]
    item_seeds = (items.select("item", F.size("item_words").alias("length"), F.inline_outer(_seeds("item_words", lengths, item=True)))
                  .select("item", "length", F.col("at").alias("item_at"), "seed"))
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    # The outer form of inline keeps the optimizer from a filter that would split the text anew for each seed.
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    hits = (texts.select("id", _words(F.col("text")).alias("words"))
            .select("id", F.inline_outer(_seeds("words", lengths)))
            .join(item_seeds, "seed")
            .select("id", "item", (F.col("at") - F.col("item_at")).alias("at_word")).distinct())

    inside = F.transform("item_words", lambda word, k: F.when(
        (k + F.col("at_word") >= 0) & (k + F.col("at_word") < F.size("words")),
        F.when(F.get("words", k + F.col("at_word")) == word, 1).otherwise(0)))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda sum_, x: sum_ + F.coalesce(x, F.lit(0)))
    width = F.least(F.lit(window), F.size("same"))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("same") - width + 1),
                                   lambda a: total(F.slice("same", a, width))))
    return (texts.join(hits, "id").join(items, "item")
            .select("id", "item", "at_word", "item_words", _once(_words(F.col("text"))).alias("words"))
            .select("id", "item", "at_word", _once(inside).alias("same"))
            .where(best * window >= least * width)
            .select("id", "item", F.struct(total(F.col("same")).alias("equal"), (-F.col("at_word")).alias("before"),
                                           F.size(F.filter("same", lambda x: x.isNotNull())).alias("compared")).alias("found"))
            .groupBy("id", "item").agg(F.max("found").alias("found"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("found.before")).alias("at_word"),
                    F.col("found.compared").alias("compared"), F.col("found.equal").alias("equal")))


def without_passages(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage with a test item. Texts alone decide, whatever ids are null or repeated."""
    key = next(name for k in range(len(docs.columns) + 1) if (name := f"text_key_{k}") not in docs.columns)
    keyed = docs.withColumn(key, F.md5(F.coalesce(F.col(text_column).cast("string"), F.lit(""))))
    return keyed.join(shared_passages(keyed, items, key, text_column).select(key).distinct(), key, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with a passage of a benchmark item, with the item."""
    return shared_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
