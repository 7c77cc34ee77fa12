"""Texts rearranged for fill-in-the-middle training, by piece tables.

A document is never copied while it is taken apart. Its text stays in one immutable buffer, the
sentinels in another, and a piece table lists which stretch of which buffer comes next. Cutting
splits an entry of the table, arranging permutes the entries, and the inverse permutation restores
the text. Digests read the buffers entry by entry.

A text is cut at line ends into prefix, middle and suffix. Where it is cut and in which order the
parts are written follow from the document's id alone, so every run gives the same result:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is, for empty texts, texts that contain a sentinel and the share of
  documents that is left alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.batches import text_slices

SEED = 7
REARRANGED = 100
"""Documents in a hundred that are rearranged."""
SUFFIX_FIRST = 50
"""Rearranged documents in a hundred that begin with the suffix."""

SENTINELS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
TEXT_ORDER = ("prefix", "middle", "suffix")


class PieceTable:
    """A text as a list of ``(buffer, start, end)`` over buffers that never change."""

    def __init__(self, buffer: memoryview):
        self.pieces = [(buffer, 0, len(buffer))]

    def cut(self, *places: int) -> None:
        """Split a table of one piece at the given places, in rising order."""
        (buffer, start, end), = self.pieces
        bounds = [start, *places, end]
        self.pieces = [(buffer, a, b) for a, b in zip(bounds, bounds[1:])]

    def arrange(self, order: list[int]) -> None:
        self.pieces = [self.pieces[k] for k in order]

    def insert(self, place: int, buffer: bytes) -> None:
        self.pieces.insert(place, (memoryview(buffer), 0, len(buffer)))

    def stretches(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield buffer[start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for stretch in self.stretches():
            digest.update(stretch)
        return digest.hexdigest()

    def text(self) -> bytes:
        return b"".join(self.stretches())


def characters(data: memoryview) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)) if len(data) else 0


def draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four 32-bit numbers that depend on the document's id only (a missing id counts as empty)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4))


def line_ends(data: memoryview) -> np.ndarray:
    """0 and the byte after each line; a last line may lack its line break."""
    ends = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10) + 1 if len(data) else np.zeros(0, dtype=np.int64)
    last = [len(data)] if len(data) and (not len(ends) or ends[-1] < len(data)) else []
    return np.concatenate([[0], ends, last]).astype(np.int64)


def rearranged(table: PieceTable, form: str) -> None:
    """Put the parts prefix, middle, suffix of a table in the order of ``form``, each after its sentinel."""
    order = ORDERS[form]
    table.arrange([TEXT_ORDER.index(part) for part in order])
    for place, part in enumerate(order):
        table.insert(2 * place, SENTINELS[part])


def restored_table(output: memoryview, form: str) -> PieceTable:
    """The original text as pieces of a rearranged one."""
    table = PieceTable(output)
    if form == "plain":
        return table
    order, data = ORDERS[form], bytes(output)
    starts = [data.index(SENTINELS[part]) for part in order]
    table.cut(*[place for start in starts for place in (start, start + 3)])
    # Pieces: nothing, then a sentinel and its part three times over.
    table.arrange([2 + 2 * order.index(part) for part in TEXT_ORDER])
    return table


def _texts(column: pa.Array) -> Iterator[memoryview]:
    for value in column.cast(pa.binary()):
        yield memoryview(value.as_buffer() if value.is_valid else b"")


def infilled(docs: DataFrame, seed: int = SEED, share: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output, output_sha256`` of every row of ``docs``.

    ``n`` is the number of lines, ``output`` the rearranged text; the lengths are null for plain
    texts. A null text counts as empty. Repeated rows and ids each give their own row, a missing id
    is drawn for like an empty one, and other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc_id, data in zip(part.column("doc_id").to_pylist(), _texts(part.column("text"))):
                    ends, (h1, h2, h3, h4) = line_ends(data), draws(doc_id, seed)
                    n = len(ends) - 1
                    table, form, lengths = PieceTable(data), "plain", (None, None)
                    if n and h3 % 100 < share and not any(mark in bytes(data) for mark in SENTINELS.values()):
                        form = "spm" if h4 % 100 < suffix_first else "psm"
                        first, second = (int(ends[k]) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                        table.cut(first, second)
                        lengths = (characters(data[:first]), characters(data[first:second]))
                        rearranged(table, form)
                    rows.append((doc_id, n, form, *lengths, table.text(), table.sha256()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        write, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def restored(rows: DataFrame, with_text: bool = True) -> DataFrame:
    """``rows`` of :func:`infilled` with the original text, rebuilt from ``output`` and ``form``.

    Instead of ``output`` they have ``text`` (left out unless ``with_text``) and ``restored_sha256``.
    """
    kept = [field for field in rows.schema if field.name != "output"]
    added = [("text", "string")] * with_text + [("restored_sha256", "string")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "output"):
                tables = [restored_table(data, form) for data, form in zip(
                    _texts(part.column("output")), part.column("form").to_pylist())]
                texts = [pa.array([table.text() for table in tables], pa.string())] if with_text else []
                digests = pa.array([table.sha256() for table in tables], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(field.name) for field in kept] + texts + [digests],
                                                 names=[field.name for field in kept] + [name for name, _ in added])

    schema = ", ".join([f"{field.name} {field.dataType.simpleString()}" for field in kept]
                       + [f"{name} {kind}" for name, kind in added])
    return rows.mapInArrow(read, schema)


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each row of ``documents`` is rearranged, with digests of the result and of the text restored from it."""
    return restored(infilled(spark.read.parquet(f"{tables_dir}/documents.parquet")), with_text=False)
