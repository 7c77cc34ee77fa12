"""Texts scored by a smoothed three-word language model that is learned from part of them.

Neither the vocabulary nor the model has to fit into one machine. Documents are cut into blocks,
and blocks and shards exchange compressed arrays:

1. Each block lists its different words with the number of times they occur in training texts. A
   shard owns a part of all words by their hash, adds up the counts, and tells every block the id and
   count of its words.
2. Each block lists its different three-word sequences. A shard owns the sequences with certain
   middle words: it builds an Elias-Fano trie (:mod:`lendlake.llm.ngram_trie`) of those that occur in
   training texts, maps it into memory, and looks up the sequences of every block in it.
3. Each block adds up the probabilities of its documents' tokens.

However often a word or sequence occurs, a block sends it once. Sequences around a very frequent
middle word are dealt out by the word before it, one class for each CLASS_TOKENS occurrences; such a
word has successor statistics for each class instead of common ones. What stays together are the
different successors of one pair of words.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.batches import text_bytes, text_slices
from lendlake.llm.ngram_trie import Trie, probability
from lendlake.llm.shingles import SPACE, mix, span_hashes
from lendlake.session import materialize

BLOCK_BYTES = 1 << 23
WORD_SHARD_BYTES = 1 << 26
TRIE_SHARD_BYTES = 6_000_000
"""Text for each block, for each shard of the vocabulary and for each trie."""
CLASS_TOKENS = 1 << 20

UNSEEN, BEGIN, FIRST_ID = 0, 1, 2
"""Ids of words that no training text has, of the place before a text, and of the first word."""

MESSAGES = "block long, kind string, shard int, data binary"
TEXT, WORDS, IDS, SEQUENCES, CODES = "text", "words", "ids", "sequences", "codes"


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers from 0 on, compressed byte plane by byte plane."""
    head, planes = [len(arrays)], []
    for array in arrays:
        width = np.min_scalar_type(int(array.max(initial=0))).itemsize
        head += [width, len(array)]
        planes.append(array.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes())
    return zstandard.compress(np.array(head, dtype="<i8").tobytes() + b"".join(planes), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    raw = zstandard.decompress(data)
    n = int(np.frombuffer(raw, "<i8", 1)[0])
    head, at, arrays = np.frombuffer(raw, "<i8", 2 * n, 8).tolist(), 8 + 16 * n, []
    for width, length in zip(head[::2], head[1::2]):
        planes = np.frombuffer(raw, np.uint8, width * length, at).reshape(width, length)
        arrays.append(np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64))
        at += width * length
    return arrays


def messages(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.binary()))],
                    names=["block", "kind", "shard", "data"])


def in_order(table: pa.Table, by: str) -> list[dict]:
    """Messages in a fixed order, whichever arrived first."""
    return table.sort_by(by).to_pylist()


# --------------------------------------------------------------------------------------------
# 1. Words.

def tokenised(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokens of all texts in a row as places in a list of words, tokens of each text, and the words.

    Every text ends with one token more, the empty word.
    """
    data, offsets = text_bytes(texts)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    solid = np.append(~SPACE[lower], False)
    edge = np.zeros(len(solid), dtype=bool)
    edge[offsets] = True
    before = np.append(False, solid[:-1])
    starts = np.flatnonzero(solid & (~before | edge))
    ends = np.flatnonzero(before & (~solid | edge))
    bounds = np.append(0, np.cumsum(ends - starts))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(lower[solid[:-1]])]).dictionary_encode()
    per_text = np.diff(np.searchsorted(starts, offsets))
    tokens = np.insert(words.indices.to_numpy().astype(np.int64), np.cumsum(per_text), len(words.dictionary))
    return tokens, per_text + 1, pa.concat_arrays([words.dictionary, pa.array([b""], pa.large_binary())])


def listed(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and bytes of words."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = words.buffers()[2]
    return np.diff(offsets), np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]


def blocks(docs: DataFrame, word_shards: int) -> DataFrame:
    """Messages from ``docs`` (doc_id, text, held_out): each block's tokens, and its words for each shard."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, max_bytes=BLOCK_BYTES):
                tokens, sizes, words = tokenised(part.column("text"))
                held = part.column("held_out").to_numpy(zero_copy_only=False).astype(np.int64)
                order = np.argsort(-np.bincount(tokens, minlength=len(words)), kind="stable")
                words, rank = words.take(pa.array(order)), np.empty(len(order), dtype=np.int64)
                rank[order] = np.arange(len(order))
                tokens = rank[tokens]
                trained = np.bincount(tokens[np.repeat(held, sizes) == 0], minlength=len(words))
                lengths, data = listed(words)
                ends = np.cumsum(lengths)
                shard = (span_hashes(data, ends - lengths, ends) % np.uint64(word_shards)).astype(np.int64)
                ids = part.column("doc_id")
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                ids = ids.fill_null(0).to_numpy().view(np.uint64)
                rows = [(block, TEXT, -1, pack(ids >> np.uint64(32), ids & np.uint64(0xFFFFFFFF), known, held, sizes, tokens, shard))]
                for k in np.unique(shard).tolist():
                    own = np.flatnonzero(shard == k)
                    rows.append((block, WORDS, k, pack(trained[own], *listed(words.take(pa.array(own))))))
                yield from messages(rows).to_batches()
                block += 1

    return docs.mapInArrow(read, MESSAGES)


def word_ids(word_shards: int):
    """Answers to the word lists of all blocks for one shard: ids and training counts of their words."""

    def answer(table: pa.Table) -> pa.Table:
        lists = in_order(table, "block")
        parts = [unpack(message["data"]) for message in lists]
        lengths, data = (np.concatenate([part[k] for part in parts]) for k in (1, 2))
        bounds = np.append(0, np.cumsum(lengths))
        words = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
            None, pa.py_buffer(bounds), pa.py_buffer(data.astype(np.uint8))]).dictionary_encode()
        place = words.indices.to_numpy()
        counts = np.zeros(len(words.dictionary), dtype=np.int64)
        np.add.at(counts, place, np.concatenate([part[0] for part in parts]))
        ids = np.empty(len(counts), dtype=np.int64)
        ids[np.argsort(-counts, kind="stable")] = FIRST_ID + np.arange(len(counts)) * word_shards + lists[0]["shard"]
        ids[counts == 0] = UNSEEN
        splits = np.cumsum([len(part[1]) for part in parts])[:-1]
        # The first message also says how many words and tokens the shard has.
        totals = [np.array([np.count_nonzero(counts), counts.sum()])] + [np.zeros(2, dtype=np.int64)] * len(parts)
        return messages([(message["block"], IDS, message["shard"], pack(ids[own], counts[own], total))
                         for message, own, total in zip(lists, np.split(place, splits), totals)])

    return answer


# --------------------------------------------------------------------------------------------
# 2. Sequences.

class Block:
    """A block's documents and tokens, with the ids and counts of its words, from its messages."""

    def __init__(self, table: pa.Table):
        rows = in_order(table, "shard")
        self.number = rows[0]["block"]
        high, low, self.known, self.held, self.sizes, self.tokens, shard = unpack(rows[0]["data"])
        self.doc_ids = ((high.astype(np.uint64) << np.uint64(32)) | low.astype(np.uint64)).view(np.int64)
        answers = [unpack(row["data"]) for row in rows[1:]]
        self.ids, self.counts = np.empty(len(shard), dtype=np.int64), np.empty(len(shard), dtype=np.int64)
        order = np.argsort(shard, kind="stable")
        self.ids[order] = np.concatenate([answer[0] for answer in answers])
        self.counts[order] = np.concatenate([answer[1] for answer in answers])

    def sequences(self, trie_shards: int):
        """The block's different sequences, those of each shard together.

        Returns the shard, first word, middle word and class of each pair that begins a sequence, the
        number of sequences of each pair, their last words, and for each token its sequence.
        """
        words = len(self.ids) + 1
        start = np.cumsum(self.sizes) - self.sizes
        b = np.append(words - 1, self.tokens[:-1])
        b[start] = words - 1
        a = np.append(words - 1, b[:-1])
        a[start] = words - 1
        ids, classes = np.append(self.ids, BEGIN), np.append(self.counts, 0) // CLASS_TOKENS + 1
        pairs, pair = np.unique(b * words + a, return_inverse=True)
        a, b = ids[pairs % words], pairs // words
        kind = (mix(a.astype(np.uint64)) % classes[b].astype(np.uint64)).astype(np.int64)
        b = ids[b]
        shard = (mix((b * CLASS_TOKENS + kind).astype(np.uint64)) % np.uint64(trie_shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        grams, gram = np.unique(rank[pair] * words + self.tokens, return_inverse=True)
        runs = np.bincount(grams // words, minlength=len(pairs))
        return shard[order], a[order], b[order], kind[order], runs, ids[grams % words], gram


def asked_sequences(trie_shards: int):
    """Messages of one block to the shards that own its sequences."""

    def ask(table: pa.Table) -> pa.Table:
        block = Block(table)
        shard, a, b, kind, runs, c, gram = block.sequences(trie_shards)
        trained = np.bincount(gram[np.repeat(block.held, block.sizes) == 0], minlength=len(c))
        firsts = np.flatnonzero(np.diff(shard, prepend=-1))
        ends = np.append(firsts[1:], len(shard))
        grams = np.append(0, np.cumsum(runs))
        return messages([(block.number, SEQUENCES, shard[i],
                          pack(a[i:j], b[i:j], kind[i:j], runs[i:j], c[grams[i]:grams[j]], trained[grams[i]:grams[j]]))
                         for i, j in zip(firsts.tolist(), ends.tolist())])

    return ask


def looked_up_sequences(table: pa.Table) -> pa.Table:
    """Answers of one shard: the probability codes of every block's sequences, from a trie of all of them."""
    lists = in_order(table, "block")
    parts = [unpack(message["data"]) for message in lists]
    a, b, kind, runs, c, trained = (np.concatenate([part[k] for part in parts]) for k in range(6))
    b = b * CLASS_TOKENS + kind
    seen, pair = trained > 0, np.repeat(np.arange(len(a)), runs)
    with tempfile.TemporaryDirectory() as folder:
        Trie.of(a[pair[seen]], b[pair[seen]], c[seen], trained[seen]).write(f"{folder}/trie")
        trie, out = Trie.open(f"{folder}/trie"), []
        for message, (a, b, kind, runs, c, _) in zip(lists, parts):
            own, rest = trie.find(a, b * CLASS_TOKENS + kind, c, runs)
            out.append((message["block"], CODES, message["shard"], pack(own, rest)))
        del trie
    return messages(out)


# --------------------------------------------------------------------------------------------
# 3. Documents.

SCORES = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


def document_scores(trie_shards: int, words: int, tokens: int):
    def add_up(own: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(own)
        gram = block.sequences(trie_shards)[-1]
        parts = [unpack(message["data"]) for message in in_order(answers, "shard")]
        own_codes, rests = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
        single = (block.counts + 1) / (tokens + words + 1)
        p = (probability(own_codes)[gram] + probability(rests)[gram] * single[block.tokens])
        start = np.cumsum(block.sizes) - block.sizes
        sums = [np.add.reduceat(values, start) for values in (
            (block.counts > 0)[block.tokens].astype(np.int64), np.log10(single)[block.tokens], np.log10(np.minimum(p, 1)))]
        return pa.table([pa.array(block.doc_ids, mask=block.known == 0), pa.array(block.held == 1), pa.array(block.sizes),
                         pa.array(sums[0]), pa.array(np.full(len(start), tokens)), *map(pa.array, sums[1:])],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return add_up


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text), scored by a model of the rows that aren't ``held_out``.

    Words are split at blanks and line breaks, with A to Z in lower case; one more token ends each text.
    ``score`` is the base-ten logarithm of the text's probability, ``base_score`` that of its single
    words with one added to each count, ``n_known`` the number of tokens that training texts have.

    A null text counts as empty, a null ``held_out`` as false. Repeated rows count and are returned as
    often as they occur, rows without doc_id too. Without training texts every word has the same
    probability. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    word_shards, trie_shards = 1 + size // WORD_SHARD_BYTES, 1 + size // TRIE_SHARD_BYTES
    told = materialize(blocks(docs, word_shards))
    ids = materialize(told.where(F.col("kind") == WORDS).groupBy("shard").applyInArrow(word_ids(word_shards), MESSAGES))
    words, tokens = vocabulary_totals(ids)
    known = told.where(F.col("kind") == TEXT).union(ids)
    answers = (known.groupBy("block").applyInArrow(asked_sequences(trie_shards), MESSAGES)
               .groupBy("shard").applyInArrow(looked_up_sequences, MESSAGES))
    return known.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        document_scores(trie_shards, words, tokens), SCORES)


def vocabulary_totals(ids: DataFrame) -> tuple[int, int]:
    """Different words and tokens of the training texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.array([unpack(data.as_py())[2] for data in batch.column("data")]).reshape(-1, 2).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(totals[:1]), pa.array(totals[1:])], names=["words", "tokens"])

    sums = ids.select("data").mapInArrow(read, "words long, tokens long").agg(F.sum("words"), F.sum("tokens")).first()
    return sums[0] or 0, sums[1] or 0


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every row of ``documents``; one id in seven is held out of the training texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return scored(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
