"""Document fingerprints: the bottom-k sketch of a text's word shingles.

A text's shingles are hashed, and the ``SIZE`` smallest distinct hashes are kept, in order. Equal
texts have equal sketches; the sketch of a whole is the bottom k of its parts' sketches; and the
sketches of two texts alone tell how many shingles they share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.simhash import shingle_hashes
from shipshape.llm.texts import ROWS_AT_ONCE, utf8

#: Hashes kept of a text; estimated shares have a standard error of about 1 / (2 sqrt(SIZE)).
SIZE = 64
WIDTH = 5
#: Hashes are 63-bit, so that their order is that of the signed integers that hold them.
HASH_RANGE = float(1 << 63)


def smallest_hashes(text: bytes, width: int, size: int) -> np.ndarray:
    hashes = shingle_hashes(text, width) >> np.uint64(1)
    if len(hashes) > 4 * size:
        few = np.unique(hashes[hashes <= np.partition(hashes, 2 * size)[2 * size]])
        if len(few) >= size:
            return few[:size].astype(np.int64)
    return np.unique(hashes)[:size].astype(np.int64)


def fingerprint(column: Column, width: int = WIDTH, size: int = SIZE) -> Column:
    """The sketch of each text: its smallest distinct shingle hashes, ascending.

    Missing texts and texts without words have an empty sketch. Several such columns of one
    projection are computed together, in one Python worker a task.
    """

    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for start in range(0, len(texts), ROWS_AT_ONCE):
            rows += [smallest_hashes(t, width, size) for t in texts.slice(start, ROWS_AT_ONCE).to_pylist()]
        return pa.array(rows, pa.list_(pa.int64()))

    return F.arrow_udf(sketch, "array<bigint>")(utf8(column))


def merge_fingerprints(df: DataFrame, key_cols: list[str], sketch_col: str, size: int = SIZE) -> DataFrame:
    """One sketch per key: that of all shingles of the key's rows together.

    Every task keeps at most ``size`` hashes of a key before the shuffle. Keys whose sketches are
    all missing or empty get an empty one; a missing key is a key of its own.
    """
    keys = df.select(*key_cols).distinct()
    hashes = df.select(*key_cols, F.explode(sketch_col).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy("_hash"))
    merged = (
        hashes.withColumn("_rank", rank).where(F.col("_rank") <= size)
        .groupBy(*key_cols).agg(F.array_sort(F.collect_list("_hash")).alias("_merged"))
    )
    same_key = [keys[k].eqNullSafe(merged[k]) for k in key_cols]
    return keys.join(merged, same_key, "left").select(
        *(keys[k] for k in key_cols),
        F.coalesce("_merged", F.array().cast("array<bigint>")).alias(sketch_col),
    )


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the two texts' distinct shingles that both have, 0 to 1.

    Two texts without words are alike (1). Exact while both have at most ``size`` shingles.
    """
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    common = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def shingle_count(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    full = (size - 1) / (F.element_at(sketch, -1) / HASH_RANGE)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise(full)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the distinct shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    alike = resemblance(a, b, size)
    shared = alike / (1 + alike) * (shingle_count(a, size) + shingle_count(b, size))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / shingle_count(a, size)))


def as_text(sketch: Column) -> Column:
    """The sketch as a string, 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
