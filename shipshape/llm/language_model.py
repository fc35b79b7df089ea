"""Log-likelihoods of whole texts under a gated recurrent language model, beside word frequencies.

Fitting first counts every word of the training texts. Then the network of ``recurrent`` learns from
all of them in rounds of growing shares: tasks go on from the same weights, each on its own texts, and
the weights they end with are averaged.

The network tells the most frequent words apart. Other words it puts into groups by their last
letters. Within a group, a word's probability follows from its count; one more word stands for all
that were never seen. Counts of frequent words are sent to every task. The others, which grow with
the training texts, are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.recurrent import Network, Trainer, log_likelihoods
from shipshape.llm.storage import stored
from shipshape.llm.texts import utf8
from shipshape.llm.words import LOWER_CASE, WHITE_SPACE, gathered, split_words, text_bytes

#: Frequent words whose count every task knows, each of at most ``LONGEST`` bytes.
KNOWN_WORDS = 131_072
LONGEST = 64
#: Words that the network tells apart, classes of them, groups of all others, and size of the state.
OWN_WORDS = 1024
CLASSES = 16
GROUPS = 31
STATE = 16
#: Share of the training texts in sixteenths, lanes of text side by side, and size of the steps.
ROUNDS = [(1, 64, 0.05), (3, 128, 0.07), (12, 256, 0.1)]
BYTES_AT_ONCE = 16_000_000
#: Parts in which weights are averaged.
PARTS = 8

#: What stands for the end of a text; no word holds a line end.
END = b"\n"


def _groups(words: pa.Array) -> np.ndarray:
    """The group of each word by its last two bytes."""
    data, starts = text_bytes(words)
    last, before = (data[np.maximum(starts[1:] - i, 0)].astype(np.int64) for i in (1, 2))
    return (last + 256 * np.where(np.diff(starts) > 1, before, 0)) % GROUPS


def _encoded(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different words, the words of all texts by number, and where each text begins, with the end last."""
    data, starts = text_bytes(texts)
    words, first = split_words(LOWER_CASE[data], starts, WHITE_SPACE)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(first, starts)


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """``word``, ``group`` and ``times`` of all words in lower case, and of the text ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, 0, BYTES_AT_ONCE):
            words, numbers, _ = _encoded(batch.column(0))
            words = pa.concat_arrays([words, pa.array([END], pa.large_binary())])
            times = np.append(np.bincount(numbers, minlength=len(words) - 1), len(batch))
            yield pa.RecordBatch.from_arrays(
                [words.cast(pa.binary()).cast(pa.string()), pa.array(_groups(words)), pa.array(times)], ["word", "group", "times"]
            )

    counts = df.select(utf8(F.col(text_col)).alias("text")).mapInArrow(run, "word string, group bigint, times bigint")
    return counts.groupBy("word", "group").agg(F.sum("times").alias("times"))


@dataclass
class Vocabulary:
    """The frequent words from the most frequent, their counts, and log10 of each group's total."""

    words: pa.Array
    counts: np.ndarray
    own: int
    group_logs: np.ndarray

    def numbers(self, texts: pa.Array) -> tuple:
        """Different words, all words with text ends as places in them, and the length of each text.

        Then, for each different word, its place among the frequent ones (-1 if it isn't one) and its
        number for the network.
        """
        words, numbers, bounds = _encoded(texts)
        words = pa.concat_arrays([words, pa.array([END], pa.large_binary())])
        places = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        own = np.where((places >= 0) & (places < self.own), places, self.own + _groups(words))
        lengths = np.diff(bounds) + 1
        order = np.full(lengths.sum(), len(words) - 1)
        order[np.arange(len(numbers)) + np.repeat(np.arange(len(lengths)), lengths - 1)] = numbers
        return words, order, lengths, places, own


@dataclass
class LanguageModel:
    """The network, all word counts, and what every task is sent."""

    network: Network
    counts: DataFrame
    vocabulary: Broadcast
    tokens: int
    words: int


def _frequent(counts: DataFrame) -> list:
    """The most frequent words, at most ``KNOWN_WORDS``, from a cut between equal counts; text ends first."""
    short = counts.where((F.octet_length("word") <= LONGEST) & (F.col("word") != END.decode()))
    level = F.floor(F.log2("times") * 16)
    cut, total = None, 0
    for r in sorted(short.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        total += r["count"]
        if total >= KNOWN_WORDS:
            break
        cut = r["level"]
    chosen = short.where(level >= cut).collect() if cut is not None else []
    ends = counts.where(F.col("word") == END.decode()).collect()
    return ends + sorted(chosen, key=lambda r: (-r["times"], r["word"]))


def fit_language_model(df: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learns from all texts of ``df``; missing texts count as empty ones."""
    spark = df.sparkSession
    counts = stored(count_words(df, text_col), "word-counts")
    sums = counts.groupBy("group").agg(F.sum("times").alias("times"), F.count("*").alias("words")).collect()
    frequent = _frequent(counts)
    times, words = np.zeros(GROUPS), np.zeros(GROUPS)
    for r in sums:
        times[r["group"]], words[r["group"]] = r["times"], r["words"]
    tokens, distinct = int(times.sum()), int(words.sum())
    own = frequent[:OWN_WORDS]
    for r in own:
        times[r["group"]] -= r["times"]
        words[r["group"]] -= 1
    vocabulary = spark.sparkContext.broadcast(Vocabulary(
        pa.array([r["word"].encode() for r in frequent] or [END], pa.large_binary()),
        np.array([r["times"] for r in frequent] or [0], np.float64), max(len(own), 1), np.log10(times + words + 1),
    ))
    network = Network.new(vocabulary.value.counts[: max(len(own), 1)], times, CLASSES, STATE)
    texts = df.select(utf8(F.col(text_col)).alias("text"))
    return LanguageModel(_train(texts, network, vocabulary), counts, vocabulary, tokens, distinct)


def _train(texts: DataFrame, network: Network, vocabulary: Broadcast) -> Network:
    """One pass over all texts, each in one round."""
    state, begin = Trainer(network, 0).packed(), 0
    for share, lanes, rate in ROUNDS:
        slot = F.pmod(F.xxhash64("text"), F.lit(sum(s for s, _, _ in ROUNDS)))

        def learn(batches: Iterator[pa.RecordBatch], state=state, lanes=lanes, rate=rate) -> Iterator[pa.RecordBatch]:
            trainer, seen = Trainer(network, rate).unpacked(state), 0
            for batch in gathered(batches, 0, BYTES_AT_ONCE // 4):
                _, order, lengths, _, own = vocabulary.value.numbers(batch.column(0))
                trainer.learn(own[order], lengths, 0, lanes)
                seen += len(order)
            if seen:
                parts = [p.tobytes() for p in np.array_split(trainer.packed(), PARTS)]
                yield pa.RecordBatch.from_pydict({"part": list(range(PARTS)), "seen": [seen] * PARTS, "state": parts})

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, total, seen = None, None, 0
            for row in (row for batch in batches for row in batch.to_pylist()):
                values = np.frombuffer(row["state"], np.float32).astype(np.float64) * row["seen"]
                if part != row["part"]:
                    if part is not None:
                        yield pa.RecordBatch.from_pydict({"part": [part], "state": [(total / seen).tobytes()]})
                    part, total, seen = row["part"], values, row["seen"]
                else:
                    total += values
                    seen += row["seen"]
            if part is not None:
                yield pa.RecordBatch.from_pydict({"part": [part], "state": [(total / seen).tobytes()]})

        ended = texts.where((slot >= begin) & (slot < begin + share)).mapInArrow(learn, "part bigint, seen bigint, state binary")
        means = ended.repartition(PARTS, "part").sortWithinPartitions("part").mapInArrow(average, "part bigint, state binary")
        rows = sorted(means.collect(), key=lambda r: r["part"])
        if rows:
            state = np.concatenate([np.frombuffer(r["state"]) for r in rows]).astype(np.float32)
        begin += share
    return Trainer(network, 0).unpacked(state).network


_SCORES = "digest binary, tokens bigint, known bigint, counted double, scored double, rare array<struct<word: string, times: bigint>>"


def score_texts(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``df`` but the text, plus the struct ``likelihood`` of each whole text.

    It has ``tokens`` (the words and one end), ``known`` (those that the training texts have),
    ``base`` (log10 of the probability by counts alone, with one added to each count) and ``score``
    (log10 of the probability under the network). Missing and empty texts are one end. An input
    column named ``likelihood`` is replaced.
    """
    kept = [c for c in df.columns if c not in (text_col, "likelihood")]
    vocabulary, network = model.vocabulary, model.network
    fields = ["digest", "tokens", "known", "counted", "scored", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, 0, BYTES_AT_ONCE):
            table = vocabulary.value
            words, order, lengths, places, own = table.numbers(batch.column(0))
            starts = np.cumsum(lengths) - lengths
            frequent = places >= 0
            counted = np.where(frequent, np.log10(table.counts[places] + 1), 0.0)
            beside = np.where(own < table.own, 0.0, counted - table.group_logs[np.maximum(own - table.own, 0)])
            logs = log_likelihoods(network, own[order], lengths, 0).astype(np.float64) / math.log(10)
            # Words that aren't frequent, with their times in each text.
            rare = np.flatnonzero(~frequent[order])
            keys = np.repeat(np.arange(len(lengths)), lengths)[rare] * len(words) + order[rare]
            keys, times = np.unique(keys, return_counts=True)
            of_text, word = np.divmod(keys, len(words))
            items = pa.StructArray.from_arrays([words.take(pa.array(word)).cast(pa.binary()).cast(pa.string()), pa.array(times)], ["word", "times"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text, np.arange(len(lengths) + 1)).astype(np.int32)), items)
            known = (frequent & (table.counts[places] > 0)).astype(np.int64)
            sums = [np.add.reduceat(v, starts) for v in (known[order], counted[order], logs + beside[order])]
            columns = [batch.column(1), pa.array(lengths), *map(pa.array, sums), lists, *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, names=[*fields, *(f"c{i}" for i in range(len(kept)))])

    texts = df.select(utf8(F.col(text_col)).alias("text"), F.unhex(F.md5(utf8(F.col(text_col)))).alias("digest"), *[
        F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)
    ])
    others = "".join(f", c{i} {texts.schema[f'c{i}'].dataType.simpleString()}" for i in range(len(kept)))
    scored = stored(texts.mapInArrow(run, _SCORES + others), "text-scores")

    # Copies of a text all bring its rare words; the first of them tells how many copies there are.
    rare = scored.select("digest", F.posexplode("rare").alias("place", "item")).select("digest", "place", "item.*")
    found = rare.join(model.counts.select("word", F.col("times").alias("count")), "word", "left")
    copies = F.count_if(F.col("place") == 0)
    sums = found.groupBy("digest").agg(
        (F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1)) / copies).alias("rare_counted"),
        (F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)) / copies).cast("bigint").alias("rare_known"),
    )
    more = F.coalesce("rare_counted", F.lit(0.0))
    likelihood = F.struct(
        "tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("known"),
        (F.col("counted") + more - F.col("tokens") * math.log10(model.tokens + model.words + 1)).alias("base"),
        (F.col("scored") + more).alias("score"),
    )
    joined = scored.join(sums, "digest", "left")
    return joined.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], likelihood.alias("likelihood"))
