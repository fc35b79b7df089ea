"""Session helpers: scratch locations on shared storage and small-table materialisation."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side table may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Largest number of bytes its texts, arrays and structs may hold together.
DEFAULT_BROADCAST_BYTES = 128 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut by writing there, so the folder must be reachable from every executor.
    It is read from the session; a session without one cannot checkpoint, which is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at ``spark.checkpoint.dir`` when not done yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/shipshape-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to reliable checkpoint storage and return it with its lineage cut.

    Used for fitted statistics and branch points: recomputation after a lost executor then
    reads the checkpoint instead of replaying the whole plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def persist(df: DataFrame) -> DataFrame:
    """Cache a DataFrame that several later jobs scan; spills to disk under memory pressure."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _size(df: DataFrame) -> tuple[int, int]:
    """Rows of a table, and the bytes in its columns of variable width."""
    widths = [F.lit(0).cast("bigint")]
    for field in df.schema.fields:
        column, kind = F.col(f"`{field.name}`"), field.dataType.typeName()
        if kind in ("string", "binary"):
            widths.append(F.octet_length(column))
        elif kind in ("array", "map", "struct"):
            widths.append(F.octet_length(F.to_json(F.struct(column))))
    total = sum((F.coalesce(w, F.lit(0)) for w in widths[1:]), widths[0])
    rows, held = df.agg(F.count("*"), F.sum(total)).first()
    return rows, held or 0


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join a side table that is usually small, broadcasting it only after checking its size.

    The side table is checkpointed first so its rows and bytes are known. Within both bounds it is
    broadcast and the big side is never shuffled (hot keys then cost nothing); beyond them the join
    falls back to a shuffle join, which adaptive execution can still split for skewed keys.
    """
    small = materialize(small)
    rows, held = _size(small)
    if rows <= max_broadcast_rows and held <= max_broadcast_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
