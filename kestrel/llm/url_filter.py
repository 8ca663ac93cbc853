"""Wildcard rules over URLs, all at once with bit masks.

A rule is a glob over a canonical URL. ``*`` stands for any characters but "/", ``**`` for any at all.
The letters of all rules are laid out over the bits of several 64-bit words. One set bit means that
a rule is matched up to there; a character moves all rules on by one shift and one mask, and the bits
before a wildcard stay. A batch of URLs is read position by position together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

#: Host and path rules of the crawl, with what they say.
HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Globs of canonical URLs that no host rule decides: trackers, adult hosts, sign-in and cart pages, files that aren't text.
BLOCKED = ["**.ads*.**", "**.adult*.**", "**.track*.**", "**/login**", "**/signin**", "**/cart**", "**/checkout**",
           "**.exe", "**.zip", "**.jpg", "**.png", "**.mp4"]


class Automaton:
    """The bit masks of some globs, and a run over a column of texts."""

    def __init__(self, globs: list[str]):
        items = [[("skip", x) if x.startswith("*") else ("byte", x)
                  for x in re.findall(r"\*\*|\*|[^*]", g.encode().decode("latin-1"))] for g in globs]
        # Bit 0 of a rule is set before its first letter; the bit of each letter is set once it is read.
        size = sum(1 + sum(kind == "byte" for kind, _ in rule) for rule in items)
        self.words = -(-size // 64)
        self.first, self.last = np.zeros((2, self.words), np.uint64)
        self.read = np.zeros((257, self.words), np.uint64)
        self.stay = np.zeros((257, self.words), np.uint64)  # row 256: past the end
        self.ends: list[tuple[int, np.uint64]] = []
        at = 0
        for rule in items:
            self._set(self.first, at)
            for kind, x in rule:
                if kind == "byte":
                    at += 1
                    self._set(self.read[ord(x)], at)
                else:
                    for b in range(256):
                        if x == "**" or b != ord("/"):
                            self._set(self.stay[b], at)
            self.ends.append((at // 64, np.uint64(1) << np.uint64(at % 64)))
            at += 1

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1) << np.uint64(bit % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """For each text and glob, whether the whole text fits."""
        order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
        sizes = np.array([len(texts[k]) for k in order], np.int64)
        data = np.frombuffer(b"".join(texts[k] for k in order), np.uint8)
        begins = np.cumsum(sizes) - sizes
        state = np.tile(self.first, (len(texts), 1))
        for at in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -at, "left"))  # the longer texts come first
            now, c = state[:active], data[begins[:active] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = moved & self.read[c] | now & self.stay[c]
        found = np.stack([state[:, word] & bit != 0 for word, bit in self.ends], 1)
        out = np.empty_like(found)
        out[order] = found
        return out


def filter_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                host_rules: dict[str, str] | None = None, blocked: list[str] | None = None) -> DataFrame:
    """One row (id, host, path, rule, verdict) per row of ``pages``.

    A host rule like "example.net/en/" fits the host, its subdomains and every path that begins so; the
    longest one decides. Elsewhere a URL that fits a glob of ``blocked`` is blocked and any other allowed.
    A null URL or one without "://" has an empty host and path, and is allowed.
    """
    host_rules = HOST_RULES if host_rules is None else host_rules
    blocked = BLOCKED if blocked is None else blocked
    rules = sorted(host_rules, key=lambda rule: (-len(rule), rule))
    automaton = Automaton([f"*.{rule}**" for rule in rules] + blocked)  # a canonical URL begins with a dot

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            found = automaton.matches([f".{host}{path}".encode() for host, path in zip(hosts, paths)])
            by_rule = found[:, :len(rules)]
            rule = [rules[k] if fits else None for k, fits in zip(by_rule.argmax(1), by_rule.any(1))] if rules else [None] * len(hosts)
            verdict = [host_rules[r] if r else "block" if bad else "allow" for r, bad in zip(rule, found[:, len(rules):].any(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             [id_column, "host", "path", "rule", "verdict"])
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    kind = pages.schema[id_column].dataType.simpleString()
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (pages.select(F.col(id_column), host.alias("host"), F.regexp_extract(url, parts, 2).alias("path"))
            .mapInArrow(run, f"`{id_column}` {kind}, host string, path string, rule string, verdict string"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the URL rules say of every page."""
    return filter_urls(read_table(spark, sf_dir, "pages"))
