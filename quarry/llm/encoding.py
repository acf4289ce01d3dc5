"""Token ids of whole batches of texts, each distinct word being encoded once.

For a tokenizer whose pre-tokenizer cuts at white space and drops it, the ids of a text are
those of its words in order. Words repeat a lot, so their ids are kept in NumPy arrays under
the word's hash and only unseen words go to the tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from quarry.llm.words import SPACE, span_hashes, text_bytes, word_spans

#: What a worker keeps: about 30 bytes a word and 200 a part.
MOST_WORDS = 600_000
MOST_PARTS = 150_000
PIECE_BYTES = 1 << 20
MARK = np.zeros(256, bool)
MARK[list(b".,;:!?")] = True
# Letters below U+0250 are composed already, and Python lowers them as the tokenizer does (but for U+0130).
PLAIN = re.compile(r"[!-~¡-įı-ɏ]+")
# The tokenizer's own split pattern.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _without_mark(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in which a mark that ends a word after an ASCII letter is a word of its own, as for the tokenizer."""
    before = data[np.maximum(ends - 2, 0)]
    letter = ((before | 32) >= 97) & ((before | 32) <= 122)
    cut = np.flatnonzero(MARK[data[ends - 1]] & (ends - starts > 1) & letter)
    inner = ends.copy()
    inner[cut] -= 1
    return np.insert(starts, cut + 1, ends[cut] - 1), np.insert(inner, cut + 1, ends[cut])


def _pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes in pieces of about PIECE_BYTES that end at white space, each with the bounds of all texts in it.

    So the arrays made for a very long text stay small.
    """
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data) and not SPACE[data[end]]:
            end += 1
        yield data[start:end], np.clip(bounds, start, min(end, len(data))) - start
        start = end


class Pool:
    """Runs of ids, one after another; new runs are added at the end."""

    def __init__(self) -> None:
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the runs with the numbers `at`, and the size of each run."""
        size = self.bounds[at + 1] - self.bounds[at]
        ends = np.cumsum(size)
        return self.ids[np.arange(size.sum()) + np.repeat(self.bounds[at] - (ends - size), size)], size


class WordEncoder:
    """Ids of `Tokenizer.encode(text, add_special_tokens=False)` for tokenizers that encode word by word."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        # The same model for parts that are lowered and cut already: it skips two slow patterns.
        self.parts = Tokenizer.from_file(path)
        self.parts.normalizer = normalizers.Sequence([])
        self.parts.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        special = [re.escape(token.content) for token in self.whole.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")
        self._forget_parts()
        self._forget_words()

    def _forget_parts(self) -> None:
        self.part: dict[str, int] = {}
        self.part_ids = Pool()

    def _forget_words(self) -> None:
        self.hashes, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.word_ids = Pool()

    def _learn(self, names: list[str], tokenizer: Tokenizer, texts: list[str]) -> None:
        found = [encoding.ids for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.part_ids.add(np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes)
        self.part.update(zip(names, range(len(self.part), len(self.part) + len(names))))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, and the number of ids of each."""
        cut: list[str] = []
        sizes = np.ones(len(words), np.int64)
        for i, word in enumerate(words):
            if not PLAIN.fullmatch(word) or self.special.search(word):
                cut.append(" " + word)  # a part never holds a space: this is a word to encode whole
            elif (low := word.lower()).isalpha():
                cut.append(low)
            else:
                parts = PARTS.findall(low)
                cut += parts
                sizes[i] = len(parts)
        if len(self.part) > MOST_PARTS:
            self._forget_parts()
        new = [part for part in dict.fromkeys(cut) if part not in self.part]
        lowered = [part for part in new if part[0] != " "]
        self._learn(lowered, self.parts, lowered)
        odd = [part for part in new if part[0] == " "]
        self._learn(odd, self.whole, [part[1:] for part in odd])
        ids, size = self.part_ids.take(np.fromiter(map(self.part.__getitem__, cut), np.int64, len(cut)))
        return ids, np.add.reduceat(size, np.cumsum(sizes) - sizes)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another (uint32), and how many each text has; NULL has none."""
        data, bounds = text_bytes(column)
        if len(data) <= PIECE_BYTES:
            return self._encoded(data, bounds)
        found = [self._encoded(*piece) for piece in _pieces(data, bounds)]
        return np.concatenate([ids for ids, _ in found]), np.sum([counts for _, counts in found], axis=0)

    def _encoded(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, counts = word_spans(data, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), counts
        if b"<" not in (raw := data.tobytes()):  # no special token, whose case would count
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
            raw = data.tobytes()
        starts, ends = _without_mark(data, starts, ends)
        counts = np.diff(np.searchsorted(starts, bounds))
        distinct, where, place = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_WORDS:
            self._forget_words()
        spot = np.searchsorted(self.hashes, distinct)
        unseen = np.ones(len(distinct), bool)
        inside = spot < len(self.hashes)
        unseen[inside] = self.hashes[spot[inside]] != distinct[inside]
        if unseen.any():
            spans = zip(starts[where[unseen]].tolist(), ends[where[unseen]].tolist())
            new = np.arange(unseen.sum(), dtype=np.int32) + np.int32(len(self.hashes))
            self.word_ids.add(*self._words([raw[a:b].decode() for a, b in spans]))
            self.hashes = np.insert(self.hashes, spot[unseen], distinct[unseen])
            self.at = np.insert(self.at, spot[unseen], new)
            spot = np.searchsorted(self.hashes, distinct)
        ids, size = self.word_ids.take(self.at[spot][place])
        return ids, np.diff(np.concatenate(([0], np.cumsum(size)))[np.concatenate(([0], np.cumsum(counts)))])


def with_end(ids: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with the id `end` after each."""
    return np.insert(ids, np.cumsum(counts), end), counts + 1


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for the tokenizer file `path`."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
