"""Near-duplicates by SimHash, with pigeonring filtering of the candidate pairs.

A 64-bit fingerprint holds, for each bit, the majority among the text's word-shingle hashes. Two
texts are linked when their fingerprints differ in at most ``max_distance`` (d) bits.

*Candidates.* A fingerprint is a ring of d + 1 segments. If two differ in at most d bits, there is
a segment from which every chain of l consecutive segments holds at most l * d / (d + 1) of the
differences. So the first segment of that chain agrees and the next holds at most one difference:
that much is an equi-join key. The longer chains are checked before the whole distance.

*Hot keys.* Copies of one text share a fingerprint and enter the search once. Where a great many
different fingerprints still share a key, their pairs are not listed: two fingerprints within d
bits both lie within about d / 2 bits of a common value, so they are grouped by such values, and
each group is linked to one of its members. The links are fewer, the connected groups the same.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.components import connected_components
from shipshape.llm.storage import stored
from shipshape.llm.texts import map_texts
from shipshape.session import materialize

BITS = 64
SEED = 42
#: Fingerprints under one key from which grouping by common values is cheaper than pairing.
HOT_KEY = 2000
#: A key that holds at least one in so many rows is joined by broadcast; there are no more such keys.
MOST_HOT_KEYS = 1000


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words, A-Z in lower case, words joined by one space.

    Fewer words give one hash of the whole sequence, no words none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - width + 1, 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, last)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes, as a signed 64-bit integer."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<i8")[0])


def simhash(column: Column, width: int = 5) -> Column:
    """The SimHash fingerprint of each text as a bigint; texts without words have 0."""
    fields = {"value": "bigint"}
    return map_texts(
        column, lambda: lambda text: (majority_bits(shingle_hashes(text, width)),), fields
    )["value"]


def segment_starts(max_distance: int) -> list[int]:
    """Bit positions where the ring's ``max_distance + 1`` segments begin."""
    return [round(BITS * i / (max_distance + 1)) for i in range(max_distance + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _mask(bits: int) -> int:
    """The lowest ``bits`` bits, set, as a signed 64-bit integer."""
    return _signed((1 << bits) - 1)


def _turned(value: Column, start: int) -> Column:
    """The fingerprint turned so that its bit ``start`` comes lowest."""
    if not start:
        return value
    return F.shiftrightunsigned(value, start).bitwiseOR(F.shiftleft(value, BITS - start))


def _keys(max_distance: int, flipped: bool) -> Column:
    """One (segment, key, turned fingerprint) per segment; ``flipped``: and per bit of the next."""
    starts = segment_starts(max_distance)
    around = [*starts, *(BITS + s for s in starts)]
    entries = []
    for i, start in enumerate(starts):
        turned = _turned(F.col("fp"), start)
        first, both = around[i + 1] - start, around[i + 2] - start
        key = turned.bitwiseAND(F.lit(_mask(both)))
        flips = [0, *(_signed(1 << b) for b in range(first, both))] if flipped else [0]
        entries += [
            F.struct(F.lit(i).alias("segment"), key.bitwiseXOR(F.lit(x)).alias("key"), turned.alias("turned"))
            for x in flips
        ]
    return F.inline(F.array(*entries))


def _chains_hold(difference: Column, segment: Column, max_distance: int) -> Column:
    """Whether chains of three and more segments, then the whole, keep to their budgets."""
    starts = segment_starts(max_distance)
    around = [*starts, *(BITS + s for s in starts)]
    holds = F.lit(True)
    for length in range(3, max_distance + 2):
        masks = F.array(*[F.lit(_mask(around[i + length] - s)) for i, s in enumerate(starts)])
        within = F.bit_count(difference.bitwiseAND(F.get(masks, segment)))
        holds = holds & (within <= length * max_distance // (max_distance + 1))
    return holds & (F.bit_count(difference) <= max_distance)


def _links_by_common_value(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within the distance would.

    Each fingerprint reaches the values within half the distance, rounded up. All that reach one
    value are linked to the smallest among those that reach it within half, rounded down.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    bits = F.sequence(F.lit(0), F.lit(BITS - 1))
    reached = fingerprints.select("fp", F.col("fp").alias("value"), F.lit(0).alias("flips"), F.lit(-1).alias("last"))
    every = reached
    for flips in range(1, far + 1):
        reached = (
            reached.select("fp", "value", "last", F.explode(bits).alias("bit"))
            .where(F.col("bit") > F.col("last"))
            .select(
                "fp",
                F.col("value").bitwiseXOR(F.expr("shiftleft(1L, bit)")).alias("value"),
                F.lit(flips).alias("flips"),
                F.col("bit").alias("last"),
            )
        )
        every = every.unionByName(reached)
    centres = (
        every.groupBy("value")
        .agg(F.min(F.when(F.col("flips") <= near, F.col("fp"))).alias("centre"), F.count("*").alias("n"))
        .where((F.col("n") > 1) & F.col("centre").isNotNull())
    )
    return (
        every.join(centres, "value")
        .where(F.col("fp") != F.col("centre"))
        .select(F.col("fp").alias("a"), F.col("centre").alias("b"))
        .distinct()
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int, hot_key: int = HOT_KEY) -> DataFrame:
    """Links (a, b) that connect every two distinct values of ``fp`` within ``max_distance`` bits."""
    if max_distance == 0:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    exact = fingerprints.select("fp", _keys(max_distance, flipped=False))
    probes = fingerprints.select("fp", _keys(max_distance, flipped=True))
    hot = materialize(
        exact.groupBy("segment", "key").count().where(F.col("count") > hot_key).drop("count")
    )
    some_hot = not hot.isEmpty()
    if some_hot:
        exact = exact.join(hot, ["segment", "key"], "left_anti")
    p, e = probes.alias("p"), exact.alias("e")
    links = p.join(
        e,
        (F.col("p.segment") == F.col("e.segment"))
        & (F.col("p.key") == F.col("e.key"))
        & (F.col("p.fp") < F.col("e.fp"))
        & _chains_hold(F.col("p.turned").bitwiseXOR(F.col("e.turned")), F.col("p.segment"), max_distance),
    ).select(F.col("p.fp").alias("a"), F.col("e.fp").alias("b"))
    if some_hot:
        crowded = probes.join(hot, ["segment", "key"], "left_semi").select("fp").distinct()
        links = links.unionByName(_links_by_common_value(crowded, max_distance))
    return links


def _labelled(rows: DataFrame, labels: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``labels``, whose ``n`` says how many of the ``total`` rows have each key.

    Keys of very many rows are at most ``MOST_HOT_KEYS``. Their rows stay where they are.
    """
    is_hot = F.col("n") * MOST_HOT_KEYS >= total
    hot = F.broadcast(labels.where(is_hot).drop("n"))
    others = rows.join(F.broadcast(labels.where(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(labels.where(~is_hot).drop("n"), key))


def near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    max_distance: int = 3,
    hot_key: int = HOT_KEY,
) -> DataFrame:
    """Each row's id, its ``fp`` and ``component_id``: the smallest id reachable over links.

    Rows of equal fingerprint belong together; rows without words, missing texts among them, all
    have fingerprint 0. One row is returned per input row, repeated ids included; rows without an
    id get a component too, but never name it (a component of such rows only has none).
    """
    rows = stored(
        df.select(F.col(id_col).alias("id"), simhash(F.col(text_col), width).alias("fp")), "fingerprints"
    )
    # Every fingerprint becomes many keys, so the few bytes of them are spread over all tasks first.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    classes = materialize(
        rows.groupBy("fp").agg(F.min("id").alias("id"), F.count("*").alias("n")).repartition(tasks, "fp")
    )
    components = connected_components(fingerprint_links(classes.select("fp"), max_distance, hot_key))
    grouped = materialize(
        classes.join(components.withColumnRenamed("node", "fp"), "fp", "left").select(
            "fp", "id", "n", F.coalesce("component", "fp").alias("component")
        )
    )
    smallest = materialize(
        grouped.groupBy("component").agg(F.min("id").alias("component_id"), F.count("*").alias("n"))
    )
    sizes = grouped.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    members = grouped.select("fp", "component", F.col("n").alias("rows"))
    named = _labelled(members, smallest, "component", sizes[0])
    named = materialize(named.select("fp", "component_id", F.col("rows").alias("n")))
    return _labelled(rows, named, "fp", sizes[1]).select(F.col("id").alias(id_col), "fp", "component_id")
