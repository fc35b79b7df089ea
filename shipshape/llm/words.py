"""Splitting many texts into words at once, as Arrow arrays without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def byte_set(characters: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is one of the ASCII ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


WHITE_SPACE = byte_set(b" \t\n\v\f\r")
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A") : ord("Z") + 1] += 32


def slices_of(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """The texts in order, in slices of at most ``max_bytes``; a longer text is a slice of its own."""
    ends = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        stop = max(int(np.searchsorted(ends, ends[at] + max_bytes, "right")) - 1, at + 1)
        yield texts.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins in it, with the end as last entry."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def split_words(data: np.ndarray, starts: np.ndarray, between: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words, and the place of each one's first byte.

    Words are the stretches without a byte of the table ``between``; none runs from one text into
    the next.
    """
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = starts[starts < len(data)]
    begins[borders] = inside[borders]
    first = np.flatnonzero(begins)
    lengths = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
    return binary_array(data[inside], lengths), first


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The array of the byte strings of these lengths that lie one after another in ``data``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def lines(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, each followed by a line end, and where each begins, with the end last."""
    data, starts = text_bytes(words)
    begins = starts + np.arange(len(starts))
    out = np.empty(begins[-1], np.uint8)
    is_word = np.ones(len(out), bool)
    is_word[begins[1:] - 1] = False
    out[is_word] = data
    out[~is_word] = ord("\n")
    return out, begins


def gathered(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in ``column`` have about ``max_bytes``.

    Texts are never cut, so a longer one is passed on when it comes.
    """
    held, size = [], 0
    for batch in batches:
        at = 0
        for part in slices_of(batch.column(column), max_bytes):
            held.append(batch.slice(at, len(part)))
            at += len(part)
            size += int(text_bytes(part)[1][-1])
            if size >= max_bytes:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)
