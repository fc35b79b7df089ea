"""Phrases whose words stand together more often than apart, with exact counts per language.

Every place in a text where a word begins is the start of a suffix. Tasks read the first words of
each suffix, add up equal beginnings, and send them to buckets by language and leading two words. In
a bucket, pointers to the beginnings are sorted by multikey three-way quicksort: one word at a time,
into smaller, equal and greater. The weight of an equal part is how often its words follow each
other anywhere in the language. Parts below the wanted count are abandoned at once, and nothing is
sorted deeper than the longest phrase. A word's own count travels as that word followed by nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.storage import stored
from shipshape.llm.texts import utf8
from shipshape.llm.words import LOWER_CASE, byte_set, lines, slices_of, split_words, text_bytes

#: Bytes of text whose phrases a task adds up before it sends them on.
BYTES_AT_ONCE = 8_000_000
WORDS_AT_ONCE = 1_000_000
#: Buckets for each shuffle partition; a task sorts one at a time.
BUCKETS_A_PARTITION = 4

_BETWEEN = byte_set(b" \t.,;:!?\n\v\f\r")
_BREAKS = byte_set(b".,;:!?\n\v\f\r")
_LINE = byte_set(b"\n")
_BLOCK = "bucket int, lang string, words binary, heads binary, weights binary"


def frequent_beginnings(heads: np.ndarray, weights: np.ndarray, min_count: int) -> tuple[np.ndarray, ...]:
    """The beginnings of one word or more that weigh at least ``min_count``: example row, words, weight.

    ``heads`` has a row of word numbers for each suffix. All open parts are split in the same pass,
    each by a word from its middle.
    """
    depth_limit = heads.shape[1]
    pointers = np.arange(len(heads))
    lengths = np.array([len(heads)] if len(heads) else [], np.int64)
    depths = np.zeros(len(lengths), np.int64)
    found = []
    while len(lengths):
        starts = np.cumsum(lengths) - lengths
        keys = heads[pointers, np.repeat(depths, lengths)]
        pivots = np.repeat(keys[starts + lengths // 2], lengths)
        part = np.repeat(np.arange(len(lengths)) * 3, lengths)
        part += keys >= pivots
        part += keys > pivots
        sizes = np.bincount(part, minlength=3 * len(lengths))
        totals = np.bincount(part, weights[pointers], 3 * len(lengths)).astype(np.int64)
        depths = np.repeat(depths, 3)
        depths[1::3] += 1
        # Pointers move to their part, in the order they had.
        targets = np.empty(len(pointers), np.int64)
        side = part - np.repeat(np.arange(len(lengths)) * 3, lengths)
        offsets = np.cumsum(sizes) - sizes
        for i in range(3):
            mine = np.flatnonzero(side == i)
            before = np.cumsum(sizes[i::3]) - sizes[i::3]
            targets[mine] = np.arange(len(mine)) + np.repeat(offsets[i::3] - before, sizes[i::3])
        moved = np.empty_like(pointers)
        moved[targets] = pointers
        enough = (totals >= min_count) & (sizes > 0)
        equal = enough.copy()
        equal[0::3] = equal[2::3] = False
        found.append((moved[offsets[equal]], depths[equal], totals[equal]))
        stay = enough & (depths < depth_limit)
        pointers = moved[np.repeat(stay, sizes)]
        lengths, depths = sizes[stay], depths[stay]
    columns = zip(*found) if found else [[np.empty(0, np.int64)]] * 3
    return tuple(np.concatenate(list(c)) for c in columns)


def _heads(texts: pa.Array, max_words: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Different words, different beginnings of suffixes in their numbers, and the times of each.

    Where a piece of text ends, the number after the last word's stands for nothing.
    """
    data, starts = text_bytes(texts)
    data = LOWER_CASE[data]
    words, first = split_words(data, starts, _BETWEEN)
    breaks = _BREAKS[data]
    breaks[starts[starts < len(data)]] = True
    piece = np.cumsum(breaks)[first]
    for at in range(0, len(words), WORDS_AT_ONCE):
        count = min(len(words) - at, WORDS_AT_ONCE)
        encoded = words.slice(at, count + max_words - 1).dictionary_encode()
        numbers, none = encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
        columns = [numbers[:count]]
        for ahead in range(1, max_words):
            column = np.full(count, none)
            size = min(count, len(numbers) - ahead)
            same = piece[at + ahead : at + ahead + size] == piece[at : at + size]
            column[:size][same] = numbers[ahead : ahead + size][same]
            columns.append(column)
        times = np.bincount(columns[0], minlength=none)
        alone = np.flatnonzero(times)
        rows = [np.column_stack([alone, *[np.full(len(alone), none)] * (max_words - 1)])]

        columns = [column[columns[1] < none] for column in columns]
        keys, limit = columns[0], none + 1
        for column in columns[1:]:
            if limit > (1 << 62) // (none + 1):
                keys, limit = np.unique(keys, return_inverse=True)[1], len(keys) + 1
            keys, limit = keys * (none + 1) + column, limit * (none + 1)
        order = np.argsort(keys)
        new = np.flatnonzero(np.diff(keys[order], prepend=-1))
        rows.append(np.column_stack([column[order[new]] for column in columns]))
        yield encoded.dictionary, np.concatenate(rows), np.concatenate([times[alone], np.diff(new, append=len(keys))])


def _blocks(lang: str, words: pa.Array, heads: np.ndarray, weights: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The beginnings, packed by bucket with the words that they need."""
    none = len(words)
    hashes = np.fromiter(map(zlib.crc32, words.to_pylist()), np.uint64, none)
    hashes = np.append(hashes, np.uint64(0)) + np.uint64(zlib.crc32(lang.encode()))
    mixed = (hashes[heads[:, 0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[heads[:, 1]]) * np.uint64(0xD6E8FEB86659FD93)
    bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    heads, weights, bucket = heads[order], weights[order].astype(np.int32), bucket[order]

    # Words are numbered anew within each bucket; what stands for nothing stays the greatest number.
    wanted, numbers = np.unique(bucket[:, None] * (none + 1) + heads, return_inverse=True)
    of_bucket, word = np.divmod(wanted, none + 1)
    begins = np.searchsorted(of_bucket, np.arange(buckets + 1))
    numbers = (numbers.reshape(heads.shape) - begins[bucket][:, None]).astype(np.int32)
    is_word = word < none
    text, ends = lines(words.take(pa.array(word[is_word])))
    cuts = ends[np.concatenate([[0], np.cumsum(is_word)])[begins]]
    rows = np.searchsorted(bucket, np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(rows))
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(used, pa.int32()),
        "lang": pa.array([lang] * len(used), pa.string()),
        "words": pa.array([text[cuts[i] : cuts[i + 1]].tobytes() for i in used], pa.binary()),
        "heads": pa.array([numbers[rows[i] : rows[i + 1]].T.tobytes() for i in used], pa.binary()),
        "weights": pa.array([weights[rows[i] : rows[i + 1]].tobytes() for i in used], pa.binary()),
    })


_COUNTS = "lang string, phrase string, n_words int, times bigint"


def _frequent(lang: str, blocks: list[dict], max_words: int, min_count: int) -> Iterator[pa.RecordBatch]:
    """The frequent phrases of one bucket, and a row without a phrase for the words that it counts."""
    starts = np.concatenate([[0], np.cumsum([len(b["words"]) for b in blocks])])
    data = np.frombuffer(b"".join(b["words"] for b in blocks), np.uint8)
    words, first = split_words(data, starts, _LINE)
    encoded = words.dictionary_encode()
    numbers, none = encoded.indices.to_numpy(), len(encoded.dictionary)
    bounds = np.searchsorted(first, starts)
    heads = np.concatenate([
        np.append(numbers[a:b], np.int32(none))[np.frombuffer(block["heads"], np.int32).reshape(max_words, -1).T]
        for block, a, b in zip(blocks, bounds, bounds[1:])
    ])
    weights = np.concatenate([np.frombuffer(b["weights"], np.int32) for b in blocks]).astype(np.int64)
    total = int(weights[heads[:, 1] == none].sum())
    yield pa.RecordBatch.from_pylist(
        [{"lang": lang, "phrase": None, "n_words": 0, "times": total}],
        pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n_words", pa.int32()), ("times", pa.int64())]),
    )
    rows, depths, totals = frequent_beginnings(heads, weights, min_count)
    for depth in range(2, max_words + 1):
        ends = heads[rows, depth - 1] == none
        # A single word is counted where it is followed by nothing, a longer phrase by its last word.
        for size, chosen in ((depth, (depths == depth) & ~ends), (1, (depths == depth) & ends & (depth == 2))):
            parts = [encoded.dictionary.take(pa.array(heads[rows[chosen], i])) for i in range(size)]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(phrase), pa.string()), "phrase": phrase,
                "n_words": pa.array(np.full(len(phrase), size, np.int32)), "times": pa.array(totals[chosen]),
            })


def count_phrases(df: DataFrame, text_col: str, lang_col: str, max_words: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``times`` of phrases that a language has ``min_count`` times.

    Rows without a phrase have ``n_words`` 0, and their ``times`` add up to all words of the language.
    """
    spark = df.sparkSession
    buckets = BUCKETS_A_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}
        size = 0

        def sent() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                for words, heads, weights in _heads(pa.concat_arrays(parts), max_words):
                    yield _blocks(lang, words, heads, weights, buckets)
            held.clear()

        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang)).cast(pa.large_binary())
                for part in slices_of(texts, BYTES_AT_ONCE):
                    held.setdefault(lang, []).append(part)
                    size += int(text_bytes(part)[1][-1])
                    if size >= BYTES_AT_ONCE:
                        yield from sent()
                        size = 0
        yield from sent()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, blocks = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if place != (row["lang"], row["bucket"]):
                    if blocks:
                        yield from _frequent(place[0], blocks, max_words, min_count)
                    place, blocks = (row["lang"], row["bucket"]), []
                blocks.append(row)
        if blocks:
            yield from _frequent(place[0], blocks, max_words, min_count)

    texts = df.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), utf8(F.col(text_col)).alias("text")
    )
    blocks = texts.mapInArrow(read, _BLOCK).repartition("bucket").sortWithinPartitions("lang", "bucket")
    return blocks.mapInArrow(count, _COUNTS)


def collocations(
    df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
) -> DataFrame:
    """Phrases of 2 to ``max_words`` words with how much more often they occur than chance would have it.

    Texts are split at punctuation and line ends, and phrases lie within a piece. ``a`` is how often
    the phrase occurs, overlaps included, and ``n`` the words of its language. A phrase is cut in two
    where that gives the lowest ``score``, a million times a²/(l·r) for parts that occur ``l`` and
    ``r`` times. Phrases are left out if a longer frequent one holds ``covered_percent`` of their
    occurrences. A missing language is ``und``; missing and empty texts have no phrases.
    """
    counts = stored(count_phrases(df, text_col, lang_col, max_words, min_count), "phrases")
    phrases = counts.where("n_words > 1")

    cuts = phrases.select("lang", "phrase", "times", F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, char_length(left) + 2)"))
    for side, name in (("left", "l"), ("right", "r")):
        parts = counts.where("n_words > 0").select("lang", F.col("phrase").alias(side), F.col("times").alias(name))
        cuts = cuts.join(parts, ["lang", side])
    wide = {c: F.col(c).cast("decimal(38,0)") for c in ("times", "l", "r")}
    cuts = cuts.withColumn("above", wide["times"] * wide["times"] * F.lit(1_000_000)).withColumn("below", wide["l"] * wide["r"])
    cuts = cuts.withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase").agg(
        F.first("times").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    )

    inner = F.expr(
        "flatten(transform(sequence(2, n_words - 1), size -> transform(sequence(1, n_words - size + 1), "
        "at -> array_join(slice(split(phrase, ' '), at, size), ' '))))"
    )
    longer = counts.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "times")
    longer = longer.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    open_phrases = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))
    )
    totals = counts.where("n_words = 0").groupBy("lang").agg(F.sum("times").alias("n"))
    return open_phrases.join(totals, "lang").select(
        "lang", "phrase", "a", F.col("lowest.l").alias("l"), F.col("lowest.r").alias("r"), "n",
        F.col("lowest.score").alias("score"),
    )


def best_phrases(phrases: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` phrases of each language with the highest score, and their ``rank`` from 1.

    Equal scores go by ``a``, then by phrase in byte order. A language's phrases are first ranked in
    parts, so that no task ranks all of them.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = phrases.withColumn("part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    )
    ranked = first.where(F.col("rank") <= limit).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    )
    return ranked.where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
