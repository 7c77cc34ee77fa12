"""Token ids packed into rows of fixed length, best fit first from the longest document down.

Each task packs what it reads, in rounds of a bounded number of tokens: nothing is shuffled, and
with thousands of documents in a round hardly any room is left. Documents longer than a row are
split, with every piece marked by its place in the document, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendlake.llm.batches import text_slices
from lendlake.llm.rank_files import encode

CONTEXT = 2048
PADDING = 50256
ROUND_TOKENS = 1 << 22

PACKED = """input_ids binary, position_ids binary, cu_seqlens array<int>,
    doc_ids array<long>, doc_starts array<long>"""


class Room:
    """Open rows by the room left in them, in a segment tree that finds the tightest fit."""

    def __init__(self, context: int):
        self.leaves = 1 << context.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(context + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int]:
        """The row with the least room that holds ``need``, and its room; (-1, 0) if none does."""
        node = need + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return -1, 0
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.open[node]
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1


def best_fit(lengths: list[int], context: int) -> list[list[int]]:
    """Pieces (by position) of each row: every piece, longest first, goes to the tightest row."""
    rows: list[list[int]] = []
    room = Room(context)
    for piece in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        row, left = room.take(lengths[piece])
        if row < 0:
            row, left = len(rows), context
            rows.append([])
        rows[row].append(piece)
        if left > lengths[piece]:
            room.add(row, left - lengths[piece])
    return rows


def _binary(matrix: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    step = matrix.shape[1] * matrix.itemsize
    offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * step)
    return pa.BinaryArray.from_buffers(pa.binary(), len(matrix), [None, offsets.buffers()[1], pa.py_buffer(matrix)])


def packed_rows(pieces: list[tuple[int | None, int, np.ndarray]], context: int) -> pa.RecordBatch:
    """Rows of ids from pieces (doc_id, place of its first token in the document, ids)."""
    rows = best_fit([len(ids) for _, _, ids in pieces], context)
    ids = np.full((len(rows), context), PADDING, dtype="<u2")
    positions = np.zeros((len(rows), context), dtype="<u2")
    count = np.arange(context, dtype="<u2")
    bounds, docs, starts = [], [], []
    for r, row in enumerate(rows):
        at, ends = 0, [0]
        for k in row:
            piece = pieces[k][2]
            ids[r, at:at + len(piece)] = piece
            positions[r, at:at + len(piece)] = count[:len(piece)]
            at += len(piece)
            ends.append(at)
        bounds.append(ends)
        docs.append([pieces[k][0] for k in row])
        starts.append([pieces[k][1] for k in row])
    return pa.RecordBatch.from_arrays(
        [_binary(ids), _binary(positions), pa.array(bounds, pa.list_(pa.int32())),
         pa.array(docs, pa.list_(pa.int64())), pa.array(starts, pa.list_(pa.int64()))],
        names=["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"])


def packed(docs: DataFrame, context: int = CONTEXT, path: str | None = None) -> DataFrame:
    """Packed rows of the ids of all texts.

    * ``input_ids``: ``context`` little-endian 16-bit ids, PADDING after the last piece;
    * ``position_ids``: as many positions, starting at 0 with every piece;
    * ``cu_seqlens``: where pieces begin and the last one ends, as attention kernels take them;
    * ``doc_ids``, ``doc_starts``: each piece's document, and the place of its first token there.

    Null and empty texts have no tokens and appear in no row. Rows that repeat, or lack a doc_id,
    are packed like any other.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for part in text_slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array(encode(text or "", path), dtype="<u2")
                    for start in range(0, len(ids), context):
                        pieces.append((doc_id, start, ids[start:start + context]))
                    held += len(ids)
                    if held >= ROUND_TOKENS:
                        yield packed_rows(pieces, context)
                        pieces, held = [], 0
        if pieces:
            yield packed_rows(pieces, context)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PACKED)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` as packed rows of CONTEXT ids."""
    return packed(spark.read.parquet(f"{tables_dir}/documents.parquet"))
