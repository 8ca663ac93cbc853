"""Token ids of many texts by a byte-level BPE tokenizer, encoding each distinct word once.

Such a tokenizer never merges across the point where white space follows other text, so a text's
ids are those of its words, each with the white space before it. Words once encoded are remembered for as long as the
Python process lives, up to a fixed size.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kestrel.llm.words import EVERY_BYTE, many_span_hashes, texts_as_bytes

#: Words encoded in one call.
TOGETHER = 2000
#: Bytes that remembered words may take. Beyond, remembering starts anew.
MOST_BYTES = 32_000_000


def default_tokenizer() -> str:
    """The path of the standard vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _plain_ends(data: np.ndarray) -> np.ndarray:
    """Which bytes surely end a character that isn't white space: printable ASCII, and two-byte
    characters from U+00C0 on. Others may be white space of Unicode."""
    plain = (data > 0x20) & (data < 0x7F)
    plain[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    return plain


class WordIds:
    """The ids of words by their hashes."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes that each id stands for: a character each
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begins, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[bytes], joinable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, and where in them each word begins and how many it has. Joinable words are encoded many at a time."""
        ids, counts = [], np.zeros(len(words), np.int32)
        order = np.argsort(~joinable, kind="stable")
        together = int(joinable.sum())
        runs = [order[at:min(at + TOGETHER, together)] for at in range(0, together, TOGETHER)] + [order[at:at + 1] for at in range(together, len(order))]
        for at in range(0, len(runs), TOGETHER):
            some = runs[at:at + TOGETHER]
            for run, found in zip(some, self.tokenizer.encode_batch_fast([b"".join([words[k] for k in run]).decode() for run in some], add_special_tokens=False)):
                own = np.array(found.ids, np.uint32)
                ids.append(own)
                if len(run) > 1:
                    ends = np.cumsum([len(words[k]) for k in run])
                    counts[run] = np.diff(np.searchsorted(np.cumsum(self.sizes[own]), ends), prepend=-1)
                else:
                    counts[run] = len(own)
        begins = np.zeros(len(words), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), begins, counts

    def look_up(self, hashes: np.ndarray, word_at: Callable[[int], bytes], joinable: np.ndarray) -> np.ndarray:
        """The places in this table of ascending distinct hashes, whose words are added if they are new."""
        if self.ids.nbytes + 20 * len(self.hashes) > MOST_BYTES:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            ids, begins, counts = self._encode([word_at(k) for k in new.tolist()], joinable[new])
            self.begins = np.insert(self.begins, at[new], begins + len(self.ids))
            self.counts = np.insert(self.counts, at[new], counts)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.hashes, hashes)
        return at


@functools.cache
def remembered(tokenizer_file: str) -> WordIds:
    """The one table of this process for a tokenizer, which leaves other cores to other tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(Tokenizer.from_file(tokenizer_file))


def token_ids(column: pa.Array, words: WordIds, slice_bytes: int = 4_000_000) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Slice by slice, the first row and the ids of each text; null counts as empty."""
    for row, data, offsets in texts_as_bytes(column, slice_bytes):
        space = (data == 32) | ((data >= 9) & (data <= 13))
        plain = _plain_ends(data)
        begins = np.zeros(len(data), bool)
        begins[1:] = space[1:] & plain[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        firsts = np.searchsorted(starts, offsets)
        hashes, where, which = np.unique(many_span_hashes(data, starts, ends, EVERY_BYTE), return_index=True, return_inverse=True)
        raw, word_starts, word_ends = data.tobytes(), starts[where], ends[where]
        at = words.look_up(hashes, lambda k: raw[word_starts[k]:word_ends[k]], space[word_starts] & plain[word_ends - 1])
        begins_of, counts = words.begins[at], words.counts[at]
        texts = []
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):  # text by text, as the places of ids take twice their room
            own = which[a:b]
            lengths = counts[own]
            text_ends = np.cumsum(lengths)
            texts.append(words.ids[np.repeat(begins_of[own] - text_ends + lengths, lengths) + np.arange(lengths.sum())])
        yield row, texts
