"""Packing token sequences of uneven length into training sequences of one size.

Vector bin packing: every example asks for tokens, one segment and some loss-bearing tokens, and a
training sequence has a limit on each. Sequences are filled one after the other, each time with
the waiting example whose demands have the largest dot product with what is left of the limits,
so an example that is rich in what is plentiful goes in first.

Every task packs the texts it reads, in a stream: nothing is shuffled, and a task holds no more
than ``POOL`` waiting pieces. It leaves at most a few sequences partly filled at its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.byte_bpe import Encoder
from shipshape.llm.texts import ROWS_AT_ONCE, utf8

#: Pieces that wait for a place before a task closes sequences.
POOL = 2048
#: Sequences are numbered within a task; the task's number stands above these bits.
SEQUENCE_BITS = 33

PIECE_SCHEMA = (
    "start bigint, length bigint, loss_tokens bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class Limits:
    """What a training sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass
class Piece:
    """Tokens ``start`` to ``start + length`` of an example; the first ``prompt`` bear no loss.

    ``ids`` holds the example's packed ids from token ``origin`` on.
    """

    key: object
    ids: bytes
    start: int
    length: int
    prompt: int
    origin: int = 0

    @property
    def loss(self) -> int:
        return self.length - min(self.length, max(0, self.prompt - self.start))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        rest = self.length - length
        return (
            replace(self, length=length),
            replace(self, start=self.start + length, length=rest),
        )

    def own_ids(self) -> bytes:
        first = 4 * (self.start - self.origin)
        return self.ids[first : first + 4 * self.length]

    def alone(self) -> Piece:
        """The piece without the rest of its example, to keep for a while."""
        return replace(self, ids=self.own_ids(), origin=self.start)

    def fitting(self, tokens: int, loss: int) -> int:
        """The most leading tokens that keep to both limits."""
        unpaid = max(0, self.prompt - self.start)
        return min(self.length, tokens, unpaid + loss)


class Packer:
    """Packs a stream of examples; ``cut`` allows splitting them over sequences."""

    def __init__(self, limits: Limits, cut: bool, first_id: int):
        self.limits, self.cut, self.next_id = limits, cut, first_id
        self.waiting: list[Piece] = []

    def add(self, piece: Piece) -> Iterator[tuple[Piece, int, int]]:
        """Takes an example; what exceeds a whole sequence is placed at once."""
        while self.cut and piece.length:
            size = piece.fitting(self.limits.tokens, self.limits.loss_tokens)
            if size == piece.length:
                break
            head, piece = piece.cut(size)
            if size == self.limits.tokens:
                yield from self.place([head])
            else:
                self.waiting.append(head.alone())
        if not self.cut and (piece.length > self.limits.tokens or piece.loss > self.limits.loss_tokens):
            raise ValueError(f"example {piece.key!r} exceeds a sequence's limits and must not be cut")
        if piece.length:
            self.waiting.append(piece.alone())
        if len(self.waiting) >= POOL:
            yield from self.fill(POOL // 4)

    def place(self, pieces: list[Piece]) -> Iterator[tuple[Piece, int, int]]:
        offset = 0
        for piece in pieces:
            yield piece, self.next_id, offset
            offset += piece.length
        self.next_id += 1

    def fill(self, leave: int) -> Iterator[tuple[Piece, int, int]]:
        """Closes sequences until at most ``leave`` pieces wait."""
        limits = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        pieces = self.waiting
        demand = np.array([[p.length, 1, p.loss] for p in pieces], float).reshape(-1, 3)
        free = np.ones(len(pieces), bool)
        left = len(pieces)
        while left > leave:
            room, chosen = limits.copy(), []
            while left:
                fits = free & (demand <= room).all(axis=1)
                if fits.any():
                    i = int(np.argmax(np.where(fits, (demand / limits) @ (room / limits), -1.0)))
                    chosen.append(pieces[i])
                    room -= demand[i]
                    free[i] = False
                    left -= 1
                    continue
                if self.cut and room[0] >= 1 and room[1] >= 1:
                    i = int(np.argmax(np.where(free, demand[:, 0], -1.0)))
                    size = pieces[i].fitting(int(room[0]), int(room[2]))
                    if size:
                        head, pieces[i] = pieces[i].cut(size)
                        demand[i] = [pieces[i].length, 1, pieces[i].loss]
                        chosen.append(head)
                        room -= [head.length, 1, head.loss]
                        continue
                break
            yield from self.place(chosen)
        self.waiting = [p for p, f in zip(pieces, free) if f]


def pack(
    df: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt: Column | None = None,
    limits: Limits = Limits(),
    end_id: int | None = 0,
    cut: bool = True,
) -> DataFrame:
    """One row per piece of an example, with its place in a training sequence.

    Examples are the texts' token ids, then ``end_id`` unless that is None. The text in ``prompt``,
    if given, precedes the text and bears no loss. Columns: the id, ``start`` (the example's ids
    before the piece), ``length``, ``loss_tokens``, ``ids`` (packed little-endian unsigned 32-bit),
    ``doc_tokens`` (the whole example's), ``sequence_id`` and ``offset`` (the piece's place there,
    without gaps from 0). Each token lies in one piece. Missing texts count as empty, so they
    consist of ``end_id`` alone, or give no row without it. Repeated ids are separate examples.
    With ``cut`` False, an example that exceeds a limit is an error.
    """
    examples = df.select(
        F.col(id_col).alias("_key"), utf8(F.lit("") if prompt is None else prompt).alias("_prompt"), utf8(F.col(text_col)).alias("_text")
    )
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")
    names = ["_key", *(c.split()[0] for c in PIECE_SCHEMA.split(", "))]
    key_type = examples.schema["_key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        packer = Packer(limits, cut, TaskContext.get().partitionId() << SEQUENCE_BITS)
        key_arrow = None

        def rows(placed: list[tuple[Piece, int, int]]) -> pa.RecordBatch:
            columns = zip(*(
                (p.key[0], p.start, p.length, p.loss, p.own_ids(), p.key[1], sequence, offset)
                for p, sequence, offset in placed
            ))
            kinds = [key_arrow, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            key_arrow = batch.schema.field("_key").type
            for first in range(0, len(batch), ROWS_AT_ONCE):
                placed = []
                for key, before, text in zip(*(c.to_pylist() for c in batch.slice(first, ROWS_AT_ONCE).columns)):
                    lead = encoder.ids(before)
                    ids = lead + encoder.ids(text) + end
                    length = len(ids) // 4
                    placed += packer.add(Piece((key, length), ids, 0, length, len(lead) // 4))
                if placed:
                    yield rows(placed)
        if placed := list(packer.fill(0)):
            yield rows(placed)

    return examples.mapInArrow(run, f"_key {key_type}, {PIECE_SCHEMA}").withColumnRenamed("_key", id_col)
