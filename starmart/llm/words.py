"""Words of whole texts as numpy arrays, read from the UTF-8 bytes of Arrow batches.

A word is a longest run of bytes other than space and the control characters
9 to 13. Words, shingles and windows are compared by 64-bit hashes that depend
on their bytes alone, so every task and every run gives the same values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: Longer words are hashed one by one.
LONG_WORD = 256

WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[32, 9, 10, 11, 12, 13]] = False
#: Classes of bytes: letters, with all bytes of non-ASCII characters, are 1, other visible ones 2.
LETTER_CLASS = np.where(WORD_BYTE, 2, 0).astype(np.uint8)
LETTER_CLASS[65:91] = LETTER_CLASS[97:123] = LETTER_CLASS[128:] = 1
LETTER = LETTER_CLASS == 1
LETTER_OR_DIGIT = LETTER.copy()
LETTER_OR_DIGIT[48:58] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD_A = np.uint64(0x9E3779B97F4A7C15)
_ODD_B = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    out = values ^ (values >> _HALF)
    out *= _ODD_A
    out ^= out >> np.uint64(29)
    out *= _ODD_B
    out ^= out >> _HALF
    return out


@dataclass
class Words:
    """Words of a block of texts; text i has the bytes borders[i] to borders[i + 1] and the words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    borders: np.ndarray

    def _eights(self) -> np.ndarray:
        """The eight bytes from each place on as one number."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        return np.ndarray(len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,))

    def beginnings(self, size: int) -> np.ndarray:
        """Up to ``size`` first bytes of each word, eight at most, as one number."""
        return self._eights()[self.starts] & _MASKS[np.minimum(self.ends - self.starts, size)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes at a time."""
        eights = self._eights()
        sizes = self.ends - self.starts
        out = mix(sizes.astype(np.uint64) + _ODD_A ^ (eights[self.starts] & _MASKS[np.minimum(sizes, 8)]))
        left = np.flatnonzero((sizes > 8) & (sizes <= LONG_WORD))
        done = 8
        while len(left):
            part = eights[self.starts[left] + done] & _MASKS[np.minimum(sizes[left] - done, 8)]
            out[left] = mix(out[left] * _ODD_B ^ part)
            done += 8
            left = left[sizes[left] > done]
        for i in np.flatnonzero(sizes > LONG_WORD):
            word = self.data[self.starts[i] : self.ends[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return out

    def joined(self, kept: np.ndarray) -> pa.Array:
        """The kept words of each text, joined by single spaces."""
        chosen = np.flatnonzero(kept)
        borders = np.searchsorted(chosen, self.first)
        stops = self.ends[chosen] + 1  # one separator after each word but a text's last
        stops[borders[1:][borders[1:] > borders[:-1]] - 1] -= 1
        edges = np.zeros(len(self.data) + 1, dtype=np.int8)
        edges[self.starts[chosen]] += 1
        edges[stops] -= 1
        inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
        text = np.where(WORD_BYTE[self.data], self.data, np.uint8(32))[inside]
        sizes = np.concatenate([[0], np.cumsum(stops - self.starts[chosen])])[borders]
        kind = np.int32 if len(text) < 1 << 31 else np.int64
        make = pa.StringArray if kind is np.int32 else pa.LargeStringArray
        return make.from_buffers(len(self.first) - 1, pa.py_buffer(sizes.astype(kind)), pa.py_buffer(text))


def find_words(data: np.ndarray, borders: np.ndarray, classes: np.ndarray = WORD_BYTE) -> Words:
    """Longest runs of bytes of one class, class 0 excepted, in the texts data[borders[i]:borders[i + 1]]."""
    own = classes[data]
    full = borders[1:] > borders[:-1]
    before, after = np.empty_like(own), np.empty_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[borders[:-1][full]] = after[borders[1:][full] - 1] = 0
    starts = np.flatnonzero((own != before) & (own != 0))
    ends = np.flatnonzero((own != after) & (own != 0)) + 1
    return Words(data, starts, ends, np.searchsorted(starts, borders), borders)


def split_characters(words: Words) -> Words:
    """Make each Chinese or Japanese character a word of its own, as those scripts have no spaces."""
    leads = np.flatnonzero((words.data >= 0xE3) & (words.data <= 0xE9))  # of three bytes each: U+3000 to U+9FFF
    if not len(leads):
        return words
    cuts = np.unique(np.concatenate([leads, leads + 3]))
    at = np.searchsorted(words.starts, cuts, side="right") - 1
    cuts = cuts[(at >= 0) & (cuts > words.starts[at]) & (cuts < words.ends[at])]
    starts, ends = np.sort(np.concatenate([words.starts, cuts])), np.sort(np.concatenate([words.ends, cuts]))
    return Words(words.data, starts, ends, np.searchsorted(starts, words.borders), words.borders)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks: first row, last row (excluded), bytes, borders of the texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_blocks(batches: Iterable[pa.RecordBatch], text: str, lower: bool = False, classes: np.ndarray = WORD_BYTE) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Cut batches into blocks of rows and find the words of their texts (NULL: none)."""
    for batch in batches:
        for row, end, data, borders in text_blocks(batch.column(batch.schema.get_field_index(text))):
            yield batch.slice(row, end - row), find_words(LOWER[data] if lower else data, borders, classes)


def run_hashes(hashes: np.ndarray, size: int, odd: np.uint64 = _ODD_A) -> np.ndarray:
    """Hash of `size` successive words from each word on; where fewer follow, the value has no meaning."""
    out = np.zeros(len(hashes), dtype=np.uint64)
    part, width, power, done = mix(hashes ^ odd), 1, int(odd), 0
    while width <= size:
        if size & width:
            out *= np.uint64(power)
            out[: max(0, len(out) - done)] += part[done:]
            done += width
        longer = part * np.uint64(power)
        longer[: max(0, len(part) - width)] += part[width:]
        part, width, power = longer, 2 * width, power * power % (1 << 64)
    return mix(out)
