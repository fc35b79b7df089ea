"""Runs of words that repeat with a period, such as a phrase said over and over.

A run is a stretch of words in which those one period apart are equal, several periods long, and
which no neighbouring word extends. ``q`` is its smallest period.

Periods up to ``SHORT`` are found by comparing the words with those 1, 2, ... ``SHORT`` places on.
Longer ones are found at scales k = 2 * SHORT, 4 * SHORT and so on, each for periods above k / 2 and
up to k. Every window of k / 2 sequences of k words has a smallest one by hash. Inside a run these
window minima repeat one period apart, and no equal sequence lies between, as a sequence at least as
long as the period starts only once in it. So neighbours among the equal minima of a scale show each
run's period. The stretch around such a pair is then compared word by word.

A run of four periods always holds two such windows one period apart, hence no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shipshape.llm.texts import utf8
from shipshape.llm.words import WHITE_SPACE, binary_array, slices_of, split_words, text_bytes

#: Periods that a run has at least, and words.
MIN_PERIODS = 4
MIN_WORDS = 6
#: Longest period that is looked for by comparing all words.
SHORT = 8
#: Bytes of text that are searched together.
BYTES_AT_ONCE = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_AGAIN = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def _hashed(values: np.ndarray) -> np.ndarray:
    mixed = (values + _MIX) * _MIX_AGAIN
    mixed ^= mixed >> _HALF
    mixed *= _MIX
    return mixed


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash of each window, the first one of equals, in ascending order."""
    bits = np.uint64(len(hashes).bit_length())
    values = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    smallest = np.minimum(to_end[:count], from_start[width - 1 : width - 1 + count])
    places = (smallest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places[np.flatnonzero(np.diff(places, prepend=-1))]


def _matching(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many places from ``at`` on, in direction ``step``, equal the word ``lag`` places on."""
    matched, size = 0, 2 * lag
    while True:
        if step > 0:
            stop = min(at + matched + size, len(words) - lag)
            own, other = words[at + matched : stop], words[at + matched + lag : stop + lag]
        else:
            start = max(at - matched - size + 1, 0)
            own, other = words[start : at - matched + 1][::-1], words[start + lag : at - matched + 1 + lag][::-1]
        differ = own != other
        if not len(differ):
            return matched
        first = int(differ.argmax())
        if differ[first]:
            return matched + first
        matched, size = matched + len(differ), 2 * size


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, given as whole numbers, in order.

    ``longest`` bounds the length of a run where that is known, as no longer periods need a look.
    """
    longest = len(words) if longest is None else min(longest, len(words))
    found: dict[tuple[int, int], int] = {}

    def keep(start: int, end: int, lag: int) -> None:
        # Multiples of a run's period fit the same stretch; the smallest is its period.
        if end - start >= max(MIN_WORDS, MIN_PERIODS * lag):
            found[start, end] = min(lag, found.get((start, end), lag))

    for lag in range(1, min(SHORT, longest // MIN_PERIODS) + 1):
        differ = np.flatnonzero(words[:-lag] != words[lag:])
        edges = np.concatenate([[-1], differ, [len(words) - lag]])
        for i in np.flatnonzero(np.diff(edges) > max(MIN_WORDS, MIN_PERIODS * lag) - lag):
            keep(int(edges[i]) + 1, int(edges[i + 1]) + lag, lag)

    hashes, length = _hashed(words.astype(np.uint64)), 1
    while length * MIN_PERIODS < longest:
        if len(hashes) <= length:
            break
        hashes = _hashed(hashes[:-length] * _MIX + hashes[length:])
        length *= 2
        if length <= SHORT or len(hashes) < length // 2:
            continue
        places = _window_minima(hashes, length // 2)
        own = hashes[places]
        order = np.argsort(own, kind="stable")
        places, own = places[order], own[order]
        lags = np.diff(places)
        pairs = np.flatnonzero((own[1:] == own[:-1]) & (lags > length // 2) & (lags <= length))
        starts, lags = places[pairs], lags[pairs]
        order = np.lexsort((starts, lags))
        starts, lags = starts[order], lags[order]
        # A pair that the equal stretch of the pair before reaches belongs to the same run.
        new = (np.diff(lags, prepend=-1) != 0) | (np.diff(starts, prepend=-1) > length)
        for start, lag in zip(starts[new].tolist(), lags[new].tolist()):
            after = _matching(words, start, lag, 1)
            before = _matching(words, start - 1, lag, -1) if start else 0
            keep(start - before, start + after + lag, lag)
    rows = sorted((start, end - start, lag) for (start, end), lag in found.items())
    return np.array(rows, np.int64).reshape(-1, 3)


def _runs_of_texts(numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all texts, sorted by text, with the text of each; ``bounds`` cuts the words into texts.

    Texts are joined by words that occur nowhere else, so no run spans two of them.
    """
    counts = np.diff(bounds)
    new_word = int(numbers.max(initial=-1)) + 1
    runs, texts = [], []
    # Texts of like length go together, for their scales to be the same.
    lengths = np.frexp(counts)[1]
    for size in np.unique(lengths[counts >= MIN_WORDS]):
        group = np.flatnonzero((lengths == size) & (counts >= MIN_WORDS))
        parts = [part for i in group for part in (numbers[bounds[i] : bounds[i + 1]], [new_word + i])]
        found = find_runs(np.concatenate(parts), int(counts[group].max()))
        begins = np.concatenate([[0], np.cumsum(counts[group] + 1)])
        of_text = np.searchsorted(begins, found[:, 0], "right") - 1
        found[:, 0] -= begins[of_text]
        runs.append(found)
        texts.append(group[of_text])
    if not runs:
        return np.empty((0, 3), np.int64), np.empty(0, np.int64)
    runs, texts = np.concatenate(runs), np.concatenate(texts)
    order = np.argsort(texts, kind="stable")
    return runs[order], texts[order]


def _collapsed(words: pa.Array, bounds: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """Per text, its words without the dropped ones, joined by spaces."""
    data, starts = text_bytes(words)
    lengths = np.diff(starts)
    kept_before = np.concatenate([[0], np.cumsum(~dropped)])
    kept = np.flatnonzero(~dropped)
    firsts = kept_before[bounds[:-1]][np.diff(kept_before[bounds]) > 0]
    gaps = np.ones(len(kept), np.int64)
    gaps[firsts] = 0
    sizes = lengths[kept] + gaps
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(ends[-1], ord(" "), np.uint8)
    is_word = np.ones(ends[-1], bool)
    is_word[ends[:-1][gaps == 1]] = False
    out[is_word] = data[np.repeat(~dropped, lengths)]
    return binary_array(out, np.diff(ends[kept_before[bounds]]))


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _periodic(texts: pa.Array) -> pa.StructArray:
    data, starts = text_bytes(texts)
    words, first = split_words(data, starts, WHITE_SPACE)
    bounds = np.searchsorted(first, starts)
    runs, of_text = _runs_of_texts(words.dictionary_encode().indices.to_numpy(), bounds)
    begins = bounds[of_text] + runs[:, 0]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begins + runs[:, 2], 1)
    np.add.at(change, begins + runs[:, 1], -1)
    collapsed = _collapsed(words, bounds, np.cumsum(change)[:-1] > 0)
    items = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(_RUN))
    offsets = np.searchsorted(of_text, np.arange(len(texts) + 1)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), items)
    n_words = pa.array(np.diff(bounds))
    return pa.StructArray.from_arrays([n_words, lists, collapsed.cast(pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])


def periodic_runs(column: Column) -> Column:
    """A struct of ``n_words``, ``runs`` and ``collapsed`` for each text.

    ``runs`` lists (start, length, period) in words, numbered from 0, by start and then period.
    ``collapsed`` is the text with only the first period of every run, its words joined by single
    spaces. Missing and empty texts have no words, no runs and an empty ``collapsed``. Words are
    separated by ASCII white space.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_periodic(part) for part in slices_of(batch, BYTES_AT_ONCE)]
            yield pa.concat_arrays(parts) if parts else _periodic(batch)

    kind = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    return F.arrow_udf(run, kind)(utf8(column))


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, the first of equals; missing if there is none."""
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")

    def more(best: Column, run: Column) -> Column:
        # Lengths and periods are numbers of words, whose products fit whole numbers.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, none, more)
