"""Document fingerprints that keep every shingle hash below a threshold.

A shingle is a run of SHINGLE_BYTES bytes. Because all texts keep the same part of all possible
hashes, fingerprints can be merged, and the overlap of two of them estimates how much of one text
is in the other, however unequal their lengths. Short texts keep all their hashes; compared with a
long text's they are first cut to the same threshold.

A fingerprint is a string: ``a`` (all hashes) or ``s`` (those below the threshold), then the
sorted hashes in eight hexadecimal digits each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.batches import text_bytes, text_slices
from lendlake.llm.shingles import span_hashes

SHINGLE_BYTES = 16
SHARE_BITS = 4
"""Long texts keep one hash in 2**SHARE_BITS."""
SHORT_TEXT = 256
"""Texts of up to so many shingles keep all hashes."""
THRESHOLD = 1 << (32 - SHARE_BITS)


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of each text. A null or empty text has no hash; one below a shingle's length has one."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - SHINGLE_BYTES + 1, 1), 0)
    first = np.cumsum(counts) - counts
    starts = np.arange(counts.sum()) + np.repeat(offsets[:-1] - first, counts)
    ends = np.minimum(starts + SHINGLE_BYTES, np.repeat(offsets[1:], counts))
    hashes = (span_hashes(data, starts, ends) >> np.uint64(32)).astype(np.uint32)
    out = []
    for start, count in zip(first, counts):
        own = hashes[start:start + count]
        kept = own if count <= SHORT_TEXT else own[own < THRESHOLD]
        out.append(("a" if count <= SHORT_TEXT else "s") + np.unique(kept).astype(">u4").tobytes().hex())
    return out


def hashes_of(fingerprint: str, all_hashes: bool) -> np.ndarray:
    """Hashes of a fingerprint; only those below the threshold unless ``all_hashes``."""
    own = np.frombuffer(bytes.fromhex(fingerprint[1:]), dtype=">u4")
    return own if all_hashes or fingerprint[0] == "s" else own[own < THRESHOLD]


def merged(one: str, other: str) -> str:
    """Fingerprint of both texts together, in which no shingle crosses from one to the other."""
    fine = one[0] == other[0] == "a"
    both = np.union1d(hashes_of(one, fine), hashes_of(other, fine))
    return ("a" if fine else "s") + both.astype(">u4").tobytes().hex()


def containment(part: str, whole: str) -> float:
    """Estimated share of the first text's shingles that the second has."""
    fine = part[0] == whole[0] == "a"
    a, b = hashes_of(part, fine), hashes_of(whole, fine)
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else float(part == whole)


def likeness(one: str, other: str) -> float:
    """The greater containment of the two: 1 for equal texts and for one that holds the other."""
    if one == other:
        return 1.0
    return max(containment(one, other) if len(one) > 1 else 0.0,
               containment(other, one) if len(other) > 1 else 0.0)


def likeness_of(one: Column, other: Column) -> Column:
    """``likeness`` of two fingerprint columns."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(map(likeness, a, b), dtype=float)

    return compare(one, other)


def with_fingerprints(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with each of these text columns replaced by its texts' fingerprints.

    Equal texts have equal fingerprints in every run. Other columns stay as they are.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, columns[0]):
                for name in columns:
                    at = part.schema.get_field_index(name)
                    marks = pa.array(fingerprints(part.column(at)), pa.string())
                    part = part.set_column(at, name, marks)
                yield part

    return rows.mapInArrow(mark, rows.schema)
