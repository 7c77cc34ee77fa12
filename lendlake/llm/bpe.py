"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can end its encoding. An Aho-Corasick automaton of
the vocabulary lists the tokens that end at each position; the one that may follow the last token
of the prefix before it is the prefix's last token. Following these back from the word's end
gives its ids, in time proportional to the word's length, without a merge loop.

Whether token v may follow token u depends on the merges at their border alone. Each part of u
that touches the border lives until u's merges absorb it, and so does each part of v; the two
tokens stay apart if no pair of such parts merges while both live.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm.batches import SLICE_BYTES, text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
END = "\U0010FFFF"
NEVER = 1 << 60
KNOWN_CHUNKS = 150_000
# str.split also parts text at these control characters, which are not white space here.
SEPARATORS = regex.compile("[\x1c-\x1f]")
SOLID = regex.compile(r"\S+")
# Outside these blocks (Latin, Greek, Cyrillic, punctuation, East Asian) Unicode versions differ in which
# characters are letters, have a small form or combine. There the tokenizer file's own rules are run.
UNSETTLED = re.compile(r"[^\x00-\u052f\u2000-\u206f\u3000-\u9fff\uac00-\ud7a3]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: printable ones for themselves."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and splitting rules of a tokenizer file whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix, ids = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {number: token for token, number in [*ids.items(), *self.special.items()]}
        self.strings = pa.array([by_id.get(number, "") for number in range(max(by_id) + 1)])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.rules = Tokenizer.from_file(path)
        self.letters = dict(enumerate(byte_letters()))

        shapes = {s: c + end for c in self.letters.values() for s, end in ((c, ""), (c + suffix, END))}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            shapes[left + right] = shapes[left] + shapes[right]
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(ids[left + right], (*pair, rank))
        self.borders: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        broken: set[int] = set()
        for token, shape in shapes.items():
            if self.stands_alone(ids[token], broken):
                self.automaton.add_word(shape, (ids[token], len(shape)))
        self.automaton.make_automaton()
        self.forget()

    def edges(self, token: int, side: int) -> list[tuple[int, int]]:
        """Parts of a token that touch its left (0) or right (1) border, each with the merge that ends it."""
        found, ends = [(token, NEVER)], NEVER
        while token in self.parts:
            ends = self.parts[token][2]
            token = self.parts[token][side]
            found.append((token, ends))
        return found

    def border_merge(self, u: int, v: int) -> int:
        """Rank of the first merge across the border of u and v, NEVER if they stay apart.

        Of equal merges the left one comes first: inside u before, inside v after the border's.
        """
        key = u << 32 | v
        known = self.borders.get(key)
        if known is None:
            rights, merge_rank = self.edges(v, 0), self.rank.get
            known = NEVER
            for a, a_ends in self.edges(u, 1):
                for b, b_ends in rights:
                    rank = merge_rank((a, b), NEVER)
                    if rank < known and rank < a_ends and rank <= b_ends:
                        known = rank
            self.borders[key] = known
        return known

    def stands_alone(self, token: int, broken: set[int]) -> bool:
        """Whether a token's own string is encoded as this one token; called in order of merges."""
        if token in self.parts:
            left, right, rank = self.parts[token]
            if left in broken or right in broken or self.border_merge(left, right) != rank:
                broken.add(token)
        return token not in broken

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word (letters standing for its bytes, END last)."""
        last, size = [0] * len(word), [0] * len(word)
        known, border_merge = self.borders.get, self.border_merge
        for end, (token, length) in self.automaton.iter(word):
            if size[end]:
                continue
            before = end - length
            if before >= 0:
                if not size[before]:
                    continue
                u = last[before]
                if (known(u << 32 | token) or border_merge(u, token)) != NEVER:
                    continue
            last[end], size[end] = token, length
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last[end])
            end -= size[end]
        return ids[::-1]

    def forget(self) -> None:
        """Start the memory of encoded chunks afresh, with the special tokens in it."""
        self.known = _Chunks(self)
        self.pool, self.starts, self.sizes = array("i"), array("q"), array("q")
        for content, number in self.special.items():
            self.known[" " + content] = self.remember([number])

    def remember(self, ids: list[int]) -> int:
        self.starts.append(len(self.pool))
        self.sizes.append(len(ids))
        self.pool.extend(ids)
        return len(self.starts) - 1

    def chunk_ids(self, chunk: str) -> list[int]:
        """Ids of text without white space, in lower case."""
        if UNSETTLED.search(chunk):
            words = [chunk[a:b] for _, (a, b) in self.rules.pre_tokenizer.pre_tokenize_str(chunk)]
        else:
            words = self.word_pattern.findall(chunk)
        if words == [chunk]:
            return self.encode_word(chunk.encode().decode("latin-1").translate(self.letters) + END)
        ids: list[int] = []
        for word in words:
            code = self.known[word]
            ids += self.pool[self.starts[code]:self.starts[code] + self.sizes[code]]
        return ids

    def chunks(self, text: str) -> list[str]:
        """Keys of ``known`` for a text: its parts between white space, and special tokens after a blank."""
        if not any(token in text for token in self.special):
            return self.plain_chunks(text)
        keys = []
        for k, piece in enumerate(self.special_pattern.split(text)):
            keys += [" " + piece] if k % 2 else self.plain_chunks(piece)
        return keys

    def plain_chunks(self, text: str) -> list[str]:
        """Normalised text between white space. Every sigma becomes the same small letter."""
        if UNSETTLED.search(text):
            text = self.rules.normalizer.normalize_str(text)
        else:
            text = normalize("NFC", text).replace("Σ", "σ").lower()
        return SOLID.findall(text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text; a null text has none."""
        if len(self.known) > KNOWN_CHUNKS:
            self.forget()
        if len(self.borders) > 2 * KNOWN_CHUNKS:
            self.borders.clear()
        codes, counts = array("q"), []
        for text in texts:
            before = len(codes)
            if text:
                codes.extend(map(self.known.__getitem__, self.chunks(text)))
            counts.append(len(codes) - before)
        code = np.frombuffer(codes, dtype=np.int64) if codes else np.zeros(0, dtype=np.int64)
        sizes = np.array(self.sizes, dtype=np.int64)[code]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(np.array(self.starts, dtype=np.int64)[code] - ends[:-1], sizes) + np.arange(ends[-1])
        ids = np.array(self.pool, dtype=np.int32)[at]
        offsets = ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Token strings of each list joined by blanks."""
        tokens = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), self.strings.take(ids.flatten()))
        return pc.fill_null(pc.binary_join(tokens, " "), "")


class _Chunks(dict):
    """Code of each chunk met so far; an unknown one is encoded on first use."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, chunk: str) -> int:
        code = self[chunk] = self.vocabulary.remember(self.vocabulary.chunk_ids(chunk))
        return code


@lru_cache(maxsize=2)
def vocabulary(path: str | None = None) -> Vocabulary:
    """The tokenizer file at ``path``, by default TOKENIZER_FILE in the folder TOKENIZER_DIR names."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def encoded(docs: DataFrame, path: str | None = None, with_decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` of every row: the ids of its whole text, none if it is null or empty.

    ``with_decoded`` adds ``text``, decoded from the ids in the same pass. Rows that repeat, or
    lack a doc_id, are encoded like any other. Texts are read in slices, and a worker remembers a
    bounded number of words.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES // 4):
                ids = vocabulary(path).encode(part.column("text").to_pylist())
                columns = {"doc_id": part.column("doc_id"), "ids": ids}
                if with_decoded:
                    columns["text"] = vocabulary(path).decode(ids)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>" + ", text string" * with_decoded)


def decoded(rows: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids, text`` of rows ``doc_id, ids``: token strings joined by blanks, special ones included.

    Null ids give an empty text; an id outside the vocabulary is an error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                text = vocabulary(path).decode(part.column("ids"))
                yield pa.RecordBatch.from_arrays([*part.columns, text], names=["doc_id", "ids", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
            .mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string"))


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids of every row of ``documents`` and of the text that they decode to."""
    back = encoded(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_decoded=True)
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
