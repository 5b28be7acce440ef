"""Token ids of whole texts, with each distinct piece of text encoded once.

Byte-pair tokenizers cut a text into words before they merge anything, and never merge across words. A text can
therefore be cut where words surely end, and its ids are those of its pieces, which mostly occurred before. Pieces are
found and looked up by hashes of their bytes, many texts at a time.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seatlens.llm.words import hashed_ranges, pieces, text_bytes

#: A worker forgets its pieces beyond this number of them or of ids, which bounds its memory.
MOST_PIECES, MOST_IDS = 1 << 19, 1 << 22
#: Texts are encoded in groups of about so many bytes.
GROUP_BYTES = 1 << 18
#: New pieces are encoded so many at a time: the tokenizer holds a few hundred bytes for each until it is done.
NEW_PIECES = 1 << 12

#: Kinds of bytes. Between two of LETTER, DIGIT and MARK a word ends; apostrophes and other letters can go on with it.
OTHER, SPACE, LETTER, DIGIT, MARK = range(5)
KINDS = np.zeros(256, np.uint8)
KINDS[33:127] = MARK
KINDS[48:58] = DIGIT
KINDS[65:91] = KINDS[97:123] = LETTER
KINDS[ord("'")] = OTHER
KINDS[[9, 10, 11, 12, 13, 32]] = SPACE


def wide_spaces(data: np.ndarray) -> np.ndarray:
    """Place of the last byte of each white-space character beyond ASCII."""
    two, three = np.flatnonzero(data[:-1] == 0xC2), np.flatnonzero((data[:-2] >= 0xE1) & (data[:-2] <= 0xE3))
    second, third = data[three + 1], data[three + 2]
    first = data[three]
    wide = (first == 0xE2) & (second == 0x80) & ((third <= 0x8A) | np.isin(third, [0xA8, 0xA9, 0xAF]))
    wide |= (first == 0xE2) & (second == 0x81) & (third == 0x9F)
    wide |= ((first == 0xE1) & (second == 0x9A) | (first == 0xE3) & (second == 0x80)) & (third == 0x80)
    return np.concatenate([two[np.isin(data[two + 1], [0x85, 0xA0])] + 1, three[wide] + 2])


class Numbers:
    """Numbers distinct 64-bit keys (never 0) in the order in which they are added; a hash table in two flat arrays."""

    def __init__(self) -> None:
        self.count, self.keys, self.values = 0, np.zeros(1 << 12, np.uint64), np.zeros(1 << 12, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - (len(self.keys).bit_length() - 1))).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        found, slots, todo = np.full(len(keys), -1, np.int64), self._slots(keys), np.arange(len(keys))
        while len(todo):
            held = self.keys[slots[todo]]
            hit = held == keys[todo]
            found[todo[hit]] = self.values[slots[todo[hit]]]
            todo = todo[~hit & (held != 0)]
            slots[todo] = (slots[todo] + 1) % len(self.keys)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Number new, distinct keys."""
        values = np.arange(self.count, self.count + len(keys), dtype=np.int32)
        self.count += len(keys)
        if 3 * self.count > 2 * len(self.keys):
            full = self.keys != 0
            keys, values = np.append(self.keys[full], keys), np.append(self.values[full], values)
            size = 1 << (2 * self.count - 1).bit_length()
            self.keys, self.values = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        slots, todo = self._slots(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == 0]
            self.keys[slots[free]] = keys[free]  # of several that want one slot, the last gets it
            placed = self.keys[slots[todo]] == keys[todo]
            self.values[slots[todo[placed]]] = values[todo[placed]]
            todo = todo[~placed]
            slots[todo] = (slots[todo] + 1) % len(self.keys)


class Lists:
    """Numbered lists of integers, one behind the other in a flat array."""

    def __init__(self, kind: type = np.uint32) -> None:
        self.ends, self.items, self.count = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, kind), 0

    def extend(self, items: np.ndarray, lengths: np.ndarray) -> None:
        used = int(self.ends[self.count])
        while self.count + len(lengths) >= len(self.ends):
            self.ends = np.append(self.ends, np.zeros_like(self.ends))
        while used + len(items) > len(self.items):
            self.items = np.append(self.items, np.zeros_like(self.items))
        self.ends[self.count + 1 : self.count + 1 + len(lengths)] = used + np.cumsum(lengths)
        self.items[used : used + len(items)] = items
        self.count += len(lengths)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The items of the numbered lists, and where each begins, with the end appended."""
        starts = self.ends[numbers]
        edges = np.append(0, np.cumsum(self.ends[numbers + 1] - starts))
        return self.items[np.repeat(starts - edges[:-1], np.diff(edges)) + np.arange(edges[-1])], edges


class Encoded(NamedTuple):
    """Ids of the rows [first, last), and where each row's begin, with the end appended."""

    first: int
    last: int
    ids: np.ndarray
    edges: np.ndarray


class Encoder:
    """Encodes texts like the tokenizer file's encode(text, add_special_tokens=False).

    separator: a special token of the vocabulary; it parts pieces that are encoded in one call.
    """

    kinds = KINDS

    def __init__(self, path: str, separator: str = "<|endoftext|>"):
        self.tokenizer = Tokenizer.from_file(path)
        self.separator, self.separator_id = separator, self.tokenizer.token_to_id(separator)
        #: Neither capitals nor white space matter, so more pieces are alike.
        self.folds = self.plain(" A \nB").tolist() == self.plain("a b").tolist()
        self.numbers, self.known = Numbers(), Lists()

    def plain(self, text: str) -> np.ndarray:
        """Ids of a text without cutting it."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode_whole(self, text: str) -> np.ndarray:
        """Ids of a text that can't be cut into pieces."""
        return self.plain(text)

    def encode_pieces(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one behind the other, and how many each has."""
        ids = self.plain(self.separator.join(parts))
        ends = np.append(np.flatnonzero(ids == self.separator_id), len(ids))
        return ids[ids != self.separator_id], np.diff(ends, prepend=-1) - 1

    def starts(self, kinds: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each byte but the first, where the row before doesn't end."""
        before, here = kinds[:-1], kinds[1:]
        space = (here != SPACE) & (before == SPACE) if self.folds else (here == SPACE) & (before != SPACE)
        return space | (before >= LETTER) & (here >= LETTER) & (before != here)

    def whole_only(self, data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Places whose rows can't be cut: special tokens, and white space that a cut would part."""
        special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        if self.folds:
            return special
        wide = wide_spaces(data)
        return np.append(special, wide[kinds[np.minimum(wide + 1, len(data) - 1)] == SPACE])

    def encode_column(self, texts: pa.Array, end_id: int | None = None) -> Iterator[Encoded]:
        """Ids of a column of texts, some rows at a time; NULL counts as empty. end_id follows each text."""
        data, edges = text_bytes(texts)
        for first, last in pieces(edges, GROUP_BYTES):
            ids, ends = self.encode_rows(data[edges[first] : edges[last]], edges[first : last + 1] - edges[first])
            if end_id is not None:
                ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
            yield Encoded(first, last, ids, ends)

    def encode_rows(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts that lie between the edges, and where each text's ids begin, with the end appended."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(edges), np.int64)
        if self.numbers.count > MOST_PIECES or self.known.ends[self.known.count] > MOST_IDS:
            self.numbers, self.known = Numbers(), Lists()
        kinds = self.kinds[data]
        begins = np.append(True, self.starts(kinds))
        begins[edges[:-1][edges[:-1] < len(data)]] = True
        begin = np.flatnonzero(begins)
        end = np.append(begin[1:], len(data))
        if self.folds:  # white space is dropped: a piece ends with its last other byte, and all-white pieces go
            spaces = np.append(0, np.cumsum(kinds == SPACE))
            white = spaces[end] - spaces[begin]
            begin, end = begin[kinds[begin] != SPACE], (end - white)[kinds[begin] != SPACE]
        whole = np.unique(np.searchsorted(edges, self.whole_only(data, kinds), "right") - 1)
        rows = np.searchsorted(edges, begin, "right") - 1
        if len(whole):
            cut = ~np.isin(rows, whole)
            begin, end, rows = begin[cut], end[cut], rows[cut]
        ids, ends = self.known.take(self._numbered(data, begin, end))
        ends = ends[np.searchsorted(rows, np.arange(len(edges)))]
        if not len(whole):
            return ids, ends
        parts = [ids[a:b] for a, b in zip(ends, ends[1:])]
        for row in whole:
            parts[row] = self.encode_whole(data[edges[row] : edges[row + 1]].tobytes().decode())
        return np.concatenate(parts), np.append(0, np.cumsum([len(part) for part in parts]))

    def _numbered(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Numbers of the pieces; those that are new are encoded."""
        keys = hashed_ranges(data, begin, end, caseless=self.folds)
        found = self.numbers.find(keys)
        if len(missing := np.flatnonzero(found < 0)):
            new, shown = np.unique(keys[missing], return_index=True)
            for start in range(0, len(new), NEW_PIECES):
                places = missing[shown[start : start + NEW_PIECES]]
                self.known.extend(*self.encode_pieces([data[a:b].tobytes().decode() for a, b in zip(begin[places], end[places])]))
            self.numbers.add(new)
            found[missing] = self.numbers.find(keys[missing])
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text."""
        return next(self.encode_column(pa.array([text], pa.string()))).ids


@functools.cache
def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; tasks that run one after the other share its pieces."""
    return Encoder(path)


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
