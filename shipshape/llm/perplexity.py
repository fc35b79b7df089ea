"""Quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each character from the four before it. Characters are taken as they are, in
every script, so the number of n-grams grows with the text that is read, and no task holds them all.

Spark counts the n-grams of all trusted text and joins each order's counts with the totals of their
contexts. To score texts, tasks add up the n-grams of each text. The most frequent n-grams, whose
number is bounded, are looked up where the text is read. All others are sent in packed blocks to the
shards of the table of log-probabilities, and what the shards find is added up for each text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.storage import stored
from shipshape.llm.texts import ROWS_AT_ONCE, utf8
from shipshape.llm.words import slices_of
from shipshape.session import join_small, materialize

ORDER = 5
#: Number of code points; a character that trusted text lacks is any of them.
CODE_POINTS = 0x110000
#: Characters that a text's score is padded with, at the median of its language, so that chance
#: does not decide on short texts.
PRIOR_CHARS = 100
#: A language's limits are mixed with those of all languages, which weigh as much as so many texts.
PRIOR_TEXTS = 50
#: How far above the usual rate a text may lie, in distances of the 99th percentile from it.
MARGIN = 3.0

#: Different n-grams that a task gathers before it hands them on.
NGRAMS_AT_ONCE = 200_000
#: Rows that the partitions of an n-gram table have on average at least, unless it is a single one.
NGRAMS_EACH = 100_000
#: Bytes of text whose n-grams a task takes at one time; a longer text is taken alone.
BYTES_AT_ONCE = 1 << 21
#: Every task has the n-grams that make up at least this share of trusted text, so at most 2^20.
FREQUENT = 2.0**-20
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)]
#: The low bits of an n-gram's key, which are free for the number of a text within its block.
_PLACE = np.uint64((1 << (ROWS_AT_ONCE - 1).bit_length()) - 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """The texts in the first column, in blocks of bounded size."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            for part in slices_of(batch.column(0).slice(start, ROWS_AT_ONCE), BYTES_AT_ONCE):
                yield part.to_pylist()


def _code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each after line ends, and the length of each text."""
    decoded = [text.decode("utf-8", "replace") for text in texts]
    before = "\n" * (ORDER - 1)
    points = np.frombuffer("".join(before + text for text in decoded).encode("utf-32-le"), "<u4")
    return points, np.fromiter(map(len, decoded), np.int64, len(decoded))


def _last_places(lengths: np.ndarray) -> np.ndarray:
    """Where, in joined code points, the n-gram that ends at each character of a text begins."""
    return np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)) * (ORDER - 1), lengths)


def ngram_keys(points: np.ndarray) -> np.ndarray:
    """A hash of the n-gram that begins at each code point, with its low bits free."""
    points = points.astype(np.uint64)
    count = max(len(points) - ORDER + 1, 0)
    keys = np.zeros(count, np.uint64)
    for i in range(ORDER):
        keys *= _FACTORS[0]
        keys += points[i : i + count]
    for shift in (32, 29):
        keys ^= keys >> np.uint64(shift)
        keys *= _FACTORS[1]
    return (keys ^ (keys >> np.uint64(32))) & ~_PLACE


def count_ngrams(texts: DataFrame, text_col: str) -> DataFrame:
    """``ngram`` and ``count`` of every n-gram of the highest order; tasks add up what they read."""

    def merged(parts: list[tuple]) -> tuple:
        keys, counts, grams = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        return keys[order][first], np.add.reduceat(counts[order], first), grams[order[first]]

    def rows(part: tuple) -> Iterator[pa.RecordBatch]:
        _, counts, grams = part
        for start in range(0, len(counts), 100_000):
            text = grams[start : start + 100_000].tobytes().decode("utf-32-le")
            ngrams = [text[i : i + ORDER] for i in range(0, len(text), ORDER)]
            yield pa.RecordBatch.from_pydict({"ngram": ngrams, "count": counts[start : start + 100_000]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for block in _blocks(batches):
            points, lengths = _code_points(block)
            if not lengths.any():
                continue
            places = _last_places(lengths)
            keys = ngram_keys(points)[places]
            order = np.argsort(keys)
            first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
            grams = points[places[order[first]][:, None] + np.arange(ORDER)]
            parts.append((keys[order[first]], np.diff(first, append=len(keys)), grams))
            held += len(first)
            if held > NGRAMS_AT_ONCE:
                parts = [merged(parts)]
                held = len(parts[0][0])
                if held > NGRAMS_AT_ONCE // 2:
                    yield from rows(parts[0])
                    parts, held = [], 0
        if parts:
            yield from rows(merged(parts))

    partial = texts.select(utf8(F.col(text_col)).alias("text")).mapInArrow(run, "ngram string, count bigint")
    return partial.groupBy("ngram").agg(F.sum("count").alias("count"))


def _partitions(*tables: DataFrame) -> int:
    """How many partitions are enough for the rows of these tables together.

    Every partition leaves files of its own in each later shuffle and checkpoint. With many
    partitions and few n-grams, these would take more disk than the n-grams do.
    """
    return -(-sum(table.count() for table in tables) // NGRAMS_EACH) or 1


def _discounts(counts: DataFrame) -> list[float]:
    """What n-grams seen once, twice and more often give up to unseen ones."""
    row = counts.agg(*[F.count(F.when(F.col("count") == i, 1)).alias(f"n{i}") for i in range(1, 5)]).first()
    n = [row[f"n{i}"] for i in range(1, 5)]
    if not all(n[:3]):
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)]


@dataclass
class Shares:
    """One order's n-grams of trusted text, and what contexts leave to the lower order.

    ``known`` has the columns ngram, count, unseen and probability, as :func:`probabilities` explains
    them, ``contexts`` has context and left.
    """

    known: DataFrame
    contexts: DataFrame


def _after_lower(rows: DataFrame, order: int, lower: DataFrame | None) -> DataFrame:
    """Adds ``unseen``: what the context leaves (``left``) of the lower order's probability."""
    if lower is None:
        return rows.withColumn("unseen", F.col("left") * F.lit(1 / CODE_POINTS))
    below = lower.select(F.col("ngram").alias("end"), F.col("probability").alias("lower"))
    rows = rows.withColumn("end", F.expr(f"right(ngram, {order - 1})")).join(below, "end")
    return rows.withColumn("unseen", F.col("left") * F.col("lower"))


def fit_perplexity(trusted: DataFrame, text_col: str = "text") -> list[Shares]:
    """The model's n-grams and contexts for every order, from the lowest.

    The lower orders count in how many different n-grams a sequence is the end.
    """
    highest = materialize(count_ngrams(trusted, text_col))
    partitions = _partitions(highest)
    orders = [highest.coalesce(partitions)]
    for order in range(ORDER - 1, 0, -1):
        ends = orders[0].select(F.expr(f"right(ngram, {order})").alias("ngram"))
        orders.insert(0, materialize(ends.groupBy("ngram").agg(F.count("*").alias("count")).coalesce(partitions)))

    model = []
    for order, counts in enumerate(orders, 1):
        once, twice, more = _discounts(counts)
        discount = F.when(F.col("count") == 1, once).when(F.col("count") == 2, twice).otherwise(more)
        parts = counts.withColumn("context", F.expr(f"left(ngram, {order - 1})")).withColumn("discount", discount)
        totals = materialize(
            parts.groupBy("context").agg(F.sum("count").alias("total"), F.sum("discount").alias("given")).coalesce(partitions)
        )
        rows = parts.join(totals, "context").select(
            "ngram", "count", ((F.col("count") - F.col("discount")) / F.col("total")).alias("own"),
            (F.col("given") / F.col("total")).alias("left"),
        )
        known = _after_lower(rows.coalesce(partitions), order, model[-1].known if model else None).select(
            "ngram", "count", "unseen", (F.col("own") + F.col("unseen")).alias("probability")
        )
        contexts = totals.select("context", (F.col("given") / F.col("total")).alias("left"))
        model.append(Shares(materialize(known.coalesce(partitions)), contexts))
    return model


def probabilities(ngrams: DataFrame, model: list[Shares]) -> DataFrame:
    """Different n-grams of the highest order with the probability of their last character.

    Adds ``probability``, ``count`` in trusted text, and ``unseen``, the probability without the
    n-gram's own share. An unseen context leaves everything to the lower order, and without text
    all characters are equally likely. Only n-grams that trusted text lacks need the lower orders.
    """
    partitions = _partitions(ngrams, model[-1].known)
    wanted, looked_up = ngrams.select("ngram").coalesce(partitions), []
    for order in range(len(model), 0, -1):
        looked_up.insert(0, materialize(wanted.join(model[order - 1].known, "ngram", "left").coalesce(partitions)))
        wanted = looked_up[0].where("count IS NULL").select(F.expr(f"right(ngram, {order - 1})").alias("ngram")).distinct()

    found = None
    for order, (shares, rows) in enumerate(zip(model, looked_up), 1):
        new = rows.where("count IS NULL").select("ngram", F.expr(f"left(ngram, {order - 1})").alias("context"))
        new = new.join(F.broadcast(shares.contexts) if order == 1 else shares.contexts, "context", "left")
        new = _after_lower(new.withColumn("left", F.coalesce("left", F.lit(1.0))).coalesce(partitions), order, found)
        new = new.select("ngram", F.lit(0).cast("bigint").alias("count"), "unseen", F.col("unseen").alias("probability"))
        found = materialize(rows.where("count IS NOT NULL").unionByName(new).coalesce(partitions))
    return found


_BINARY = ("block", "digests", "sums", "keys", "data")
_PACKED = "shard int, " + ", ".join(f"{c} binary" for c in _BINARY)
_SCHEMA = pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in _BINARY)])


def _cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the sorted keys begins, and where the last one ends."""
    bounds = np.array([(i << 64) // shards for i in range(shards)], np.uint64)
    return np.append(np.searchsorted(keys, bounds), len(keys))


def _folded(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, lowest bytes first, so that compression halves them."""
    steps = np.diff(keys, prepend=np.uint64(0)) // (_PLACE + np.uint64(1))
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unfolded(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()
    return np.cumsum(steps, dtype=np.uint64) * (_PLACE + np.uint64(1))


def _lookup_table(parts: list[pa.RecordBatch]) -> list[np.ndarray]:
    """Keys, counts, and log-probabilities with and without the own share, in order of the keys."""
    rows = pa.Table.from_batches(parts)
    points = np.frombuffer("".join(rows.column(0).to_pylist()).encode("utf-32-le"), "<u4")
    keys = ngram_keys(points)[::ORDER]
    order = np.argsort(keys)
    counts, logs, unseen = (rows.column(i).to_numpy()[order] for i in (1, 2, 3))
    return [keys[order], np.minimum(counts, 2**32 - 1).astype("u4"), logs.astype("f4"), unseen.astype("f4")]


def _nats(
    table: list[np.ndarray], at: np.ndarray, texts_of: np.ndarray, counts: np.ndarray, n_texts: int, among_trusted: bool
) -> np.ndarray:
    """The negative log-probability that the n-grams at these places of the table add to each text."""
    logs = table[2][at]
    if among_trusted:
        logs = np.where(table[1][at] == counts, table[3][at], logs)
    return np.bincount(texts_of, -logs.astype(float) * counts, n_texts)


def _packed_table(table: DataFrame, shards: int) -> DataFrame:
    """The log-probabilities of the n-grams, packed by shard."""

    def pack(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, *columns = _lookup_table(parts)
        cuts = _cuts(keys, shards)
        return pa.RecordBatch.from_pylist([
            {"shard": i, "keys": _folded(keys[a:b]), "data": b"".join(c[a:b].tobytes() for c in columns)}
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b
        ], _SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            parts.append(batch)
            held += len(batch)
            if held > NGRAMS_AT_ONCE:
                yield pack(parts)
                parts, held = [], 0
        if held:
            yield pack(parts)

    return table.mapInArrow(run, _PACKED)


def _packed_texts(texts: DataFrame, shards: int, frequent: Broadcast, among_trusted: bool) -> DataFrame:
    """How often each text has each n-gram, packed by block of texts and shard.

    Frequent n-grams are not sent. What they add to the texts is in the block's row for shard 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        for block in _blocks(batches):
            points, lengths = _code_points(block)
            keys = ngram_keys(points)[_last_places(lengths)] if lengths.any() else np.empty(0, np.uint64)
            keys |= np.repeat(np.arange(len(block), dtype=np.uint64), lengths)
            keys.sort()
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            counts = np.diff(first, append=len(keys)).astype(np.uint32)
            texts_of, keys = (keys[first] & _PLACE).astype(np.uint16), keys[first] & ~_PLACE

            sums = np.zeros(len(block))
            if len(table[0]):
                begins = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                at = np.minimum(np.searchsorted(table[0], keys[begins]), len(table[0]) - 1)
                at = np.repeat(np.where(table[0][at] == keys[begins], at, -1), np.diff(begins, append=len(keys)))
                here = at >= 0
                sums = _nats(table, at[here], texts_of[here], counts[here], len(block), among_trusted)
                keys, texts_of, counts = keys[~here], texts_of[~here], counts[~here]

            digests = b"".join(hashlib.md5(text).digest() for text in block)
            name = hashlib.md5(digests).digest()
            rows = []
            cuts = _cuts(keys, shards)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if i and a == b:
                    continue
                own = keys[a:b]
                begins = np.flatnonzero(np.diff(own, prepend=~own[:1]))
                texts_each = np.diff(begins, append=b - a).astype(np.uint16)
                rows.append({
                    "shard": i, "block": name, "digests": None if i else digests, "sums": None if i else sums.tobytes(),
                    "keys": _folded(own[begins]), "data": texts_each.tobytes() + texts_of[a:b].tobytes() + counts[a:b].tobytes(),
                })
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return texts.select(utf8(F.col("text")).alias("text")).mapInArrow(run, _PACKED)


def surprise(texts: DataFrame, model: list[Shares], among_trusted: bool = False, frequent_share: float = FREQUENT) -> DataFrame:
    """``digest`` (MD5) of each different ``text``, and ``nats``, its negative log-probability.

    ``among_trusted`` scores texts that the model has learned from as if it had not: an n-gram that
    trusted text has nowhere else counts as unseen. ``frequent_share`` decides only where n-grams
    are looked up: at most 1 / ``frequent_share`` of them can make up that share of trusted text.
    """
    spark = texts.sparkSession
    table = model[-1].known if among_trusted else probabilities(materialize(count_ngrams(texts, "text")), model)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = table.select("ngram", "count", F.log("probability"), F.log("unseen"))
    least = max((table.agg(F.sum("count")).first()[0] or 0) * frequent_share, 1)
    frequent = table.where(F.col("count") >= least).toArrow()
    frequent = spark.sparkContext.broadcast(_lookup_table(frequent.to_batches() or [pa.RecordBatch.from_pylist([], frequent.schema)]))
    packed = _packed_table(table.where(F.col("count") < least), shards)
    packed = packed.unionByName(_packed_texts(texts, shards, frequent, among_trusted))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, table = None, [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, parts, table = row["shard"], [], None
                keys, data = _unfolded(row["keys"]), row["data"]
                n = len(keys)
                if row["block"] is None:
                    parts.append((keys, *(np.frombuffer(data, t, n, 4 * n * i) for i, t in enumerate(("u4", "f4", "f4")))))
                    continue
                if table is None and parts:
                    table = [np.concatenate(c) for c in zip(*parts)]
                    order = np.argsort(table[0])
                    table, parts = [c[order] for c in table], []
                texts_each = np.frombuffer(data, np.uint16, n)
                total = (len(data) - 2 * n) // 6
                texts_of = np.frombuffer(data, np.uint16, total, 2 * n)
                counts = np.frombuffer(data[2 * n + 2 * total :], np.uint32)
                sums = np.frombuffer(row["sums"] or b"")
                if n:
                    at = np.repeat(np.searchsorted(table[0], keys), texts_each)
                    found = _nats(table, at, texts_of, counts, len(sums), among_trusted)
                    found[: len(sums)] += sums
                    sums = found
                yield pa.RecordBatch.from_pydict({
                    "block": [row["block"]], "digests": [row["digests"]], "sums": [sums.astype(np.float32).tobytes()],
                })

    def add_up(group: pa.Table) -> pa.Table:
        # Blocks of equal texts share a name; each has sent its digests once.
        digests = [d for d in group["digests"].to_pylist() if d is not None]
        nats = np.zeros(len(digests[0]) // 16)
        for part in group["sums"].to_pylist():
            sums = np.frombuffer(part, np.float32)
            nats[: len(sums)] += sums
        names = [digests[0][i : i + 16] for i in range(0, len(digests[0]), 16)]
        return pa.table({"digest": pa.array(names, pa.binary()), "nats": nats / len(digests)})

    found = (
        packed.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", F.col("block").asc_nulls_first())
        .mapInArrow(look_up, "block binary, digests binary, sums binary")
    )
    sums = found.groupBy("block").applyInArrow(add_up, "digest binary, nats double")
    return sums.groupBy("digest").agg(F.max("nats").alias("nats"))


def _scored(df: DataFrame, text_col: str, scores: DataFrame) -> DataFrame:
    """All columns of ``df``, plus ``_chars`` and ``_nats`` of its texts."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = df.withColumn("_digest", F.unhex(F.md5(text))).withColumn("_chars", F.char_length(text).cast("bigint"))
    scores = scores.select(F.col("digest").alias("_digest"), F.col("nats").alias("_nats"))
    return join_small(rows, scores, "_digest", "left").drop("_digest")


@dataclass
class QualityModel:
    """The n-gram model, and what is usual and still acceptable in each language.

    ``limits`` has a row (lang, usual, highest) for each language with trusted texts; ``usual`` and
    ``highest`` hold for all others, and are None if there is no trusted text.
    """

    ngrams: list[Shares]
    limits: DataFrame
    usual: float | None
    highest: float | None


def _padded(usual: Column) -> Column:
    return (F.col("nats") + PRIOR_CHARS * usual) / (F.col("chars") + PRIOR_CHARS)


def fit_quality(
    documents: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> QualityModel:
    """Learns from the whole texts of all documents whose id is in ``trusted_ids``.

    Of a language's trusted texts, the median rate (negative log-probability per character) is
    usual, and the highest acceptable one lies ``MARGIN`` times as far above it as the 99th
    percentile does. Both are mixed with those of all languages, the more so the fewer trusted texts
    the language has. The trusted texts are scored as if the model had not learned from them.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    ids = trusted_ids.select(F.col(id_col).alias("id")).where("id IS NOT NULL").distinct()
    trusted = join_small(rows, ids, "id", "left_semi")
    ngrams = fit_perplexity(trusted)
    scored = _scored(trusted, "text", surprise(trusted, ngrams, among_trusted=True))
    scored = stored(scored.select("lang", F.col("_chars").alias("chars"), F.col("_nats").alias("nats")), "trusted-texts")
    scored = scored.where("chars > 0")

    rate = F.col("nats") / F.col("chars")
    high = F.percentile_approx(_padded(F.col("usual")), 0.99)
    limit = F.first("usual") + MARGIN * (high - F.first("usual"))
    usual_anywhere = scored.agg(F.percentile_approx(rate, 0.5)).first()[0]
    anywhere = scored.withColumn("usual", F.lit(usual_anywhere).cast("double")).agg(limit).first()[0]

    usual = scored.where("lang IS NOT NULL").groupBy("lang").agg(F.percentile_approx(rate, 0.5).alias("usual"))
    own = F.count("*") / (F.count("*") + PRIOR_TEXTS)
    limits = join_small(scored, usual, "lang", "inner").groupBy("lang").agg(
        (own * F.first("usual") + (1 - own) * F.lit(usual_anywhere)).alias("usual"),
        (own * limit + (1 - own) * F.lit(anywhere)).alias("highest"),
    )
    return QualityModel(ngrams, materialize(limits), usual_anywhere, anywhere)


def judge_quality(df: DataFrame, model: QualityModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All columns of ``df``, plus the struct ``quality``: ``perplexity``, ``rate``, ``highest``, ``kept``.

    ``perplexity`` is that per character. A text is kept if its ``rate``, padded with
    ``PRIOR_CHARS`` usual characters, is at most ``highest``. Missing and empty texts have no
    perplexity and are not kept. Without trusted text, all others are. An input column named
    ``quality`` is replaced, and ones named ``_digest``, ``_chars``, ``_nats``, ``_lang``, ``_usual`` or
    ``_highest`` are dropped.
    """
    limits = model.limits.select(F.col("lang").alias("_lang"), F.col("usual").alias("_usual"), F.col("highest").alias("_highest"))
    scores = surprise(df.select(F.col(text_col).alias("text")), model.ngrams)
    scored = _scored(df, text_col, scores).withColumn("_lang", F.col(lang_col))
    joined = join_small(scored, limits, "_lang", "left")
    chars, nats = F.col("_chars"), F.col("_nats")
    usual = F.coalesce("_usual", F.lit(model.usual).cast("double"))
    highest = F.coalesce("_highest", F.lit(model.highest).cast("double"))
    rate = (nats + PRIOR_CHARS * usual) / (chars + PRIOR_CHARS)
    judged = F.struct(
        F.when(chars > 0, F.exp(nats / chars)).alias("perplexity"),
        rate.alias("rate"),
        highest.alias("highest"),
        ((chars > 0) & F.coalesce(rate <= highest, F.lit(True))).alias("kept"),
    )
    return joined.withColumn("quality", judged).drop("_lang", "_usual", "_highest", "_chars", "_nats")
