"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

1. Each text becomes a weighted set of five-word shingles, and its ProbMinHash signature: every
   shingle is a Poisson process whose arrivals fall on random signature slots, at a rate equal to
   its weight; a slot keeps the shingle that arrives first. A shingle stops when its next arrival
   comes after the last of the slots' first arrivals. Two texts agree on a slot with a probability
   equal to their probability Jaccard similarity.
2. Texts that are equal share one representative. Representatives that agree on a whole band of
   slots meet in a bucket, where each is compared with one member, the hub: the text that shares
   the most buckets with others. So a bucket of n texts costs n comparisons, not n squared.
3. A comparison counts the shingles of both whole texts. Links with a similarity of 0.8 or more
   join documents into groups, found by spreading the smallest id along the links.
4. Where a bucket's members are still in several groups, two of them can be near copies although
   neither is near the hub. An exact similarity join finds these pairs: with shingles ordered from
   rare to common, near copies share one of their first shingles, and its places in both texts show
   how much they can have in common at most. Pairs that can reach 0.8 are compared as before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.batches import text_slices
from lendlake.llm.shingles import GOLDEN, mix, shingle_hashes
from lendlake.session import materialize

SIMILARITY = 0.8
BANDS = 25
ROWS = 5
MOST_WEIGHT = 2
CELLS = 1 << 20
ROUNDING = 1e-6


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: 44-bit hash, position of the text, and times it occurs."""
    hashes, owner = shingle_hashes(texts)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(fresh)
    times = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return keys & np.uint64((1 << 44) - 1), (keys >> np.uint64(44)).astype(np.int64), times


def weight(times: np.ndarray) -> np.ndarray:
    """Weight of a shingle that occurs ``times``: up to MOST_WEIGHT, so that texts that differ only in how
    often they repeat a passage still share most of their signatures."""
    return np.minimum(1 + np.log(times), MOST_WEIGHT)


def prob_minhash(shingles: np.ndarray, owner: np.ndarray, weights: np.ndarray, n_texts: int,
                 slots: int) -> np.ndarray:
    """Signatures (n_texts x slots): the shingle that arrives first on each slot; 0 without shingles."""
    first = np.full(n_texts * slots, np.inf)
    winner = np.zeros(n_texts * slots, dtype=np.uint64)
    last = np.full(n_texts, np.inf)
    key, text, weight, clock = shingles, owner, weights.astype(float), np.zeros(len(shingles))
    draw = 0
    while len(key):
        draw += 1
        bits = mix(key + np.uint64(draw * int(GOLDEN) % (1 << 64)))
        clock = clock - np.log(((bits >> np.uint64(11)) + 0.5) * 2.0 ** -53) / weight
        early = clock < last[text]
        key, text, weight, clock, bits = key[early], text[early], weight[early], clock[early], bits[early]
        slot = text * slots + (mix(bits) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, clock)
        won = first[slot] == clock
        winner[slot[won]] = key[won]
        open_texts = text[np.flatnonzero(np.diff(text, prepend=-1))]
        last[open_texts] = first.reshape(n_texts, slots)[open_texts].max(axis=1)
        early = clock < last[text]
        key, text, weight, clock = key[early], text[early], weight[early], clock[early]
    return winner.reshape(n_texts, slots)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    grouped = signatures.reshape(len(signatures), bands, rows)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), grouped.shape[:2])
    for r in range(rows):
        keys = mix(keys + grouped[:, :, r])
    return keys.view(np.int64)


def signed(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, two hashes that tell texts apart, and the band keys of each text that has a word."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shingles, owner, times = weighted_shingles(part.column("text"))
                found = np.unique(owner)
                marks = prob_minhash(shingles, np.searchsorted(found, owner), weight(times), len(found), bands * rows)
                keys = band_keys(marks, bands, rows)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, bands, dtype=np.int32), pa.array(keys.reshape(-1)))
                kept = part.take(pa.array(found))
                yield pa.RecordBatch.from_arrays(
                    [kept.column("doc_id"), kept.column("text_a"), kept.column("text_b"), lists],
                    names=["doc_id", "text_a", "text_b", "bands"])

    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_a"),
        F.xxhash64(F.lit(1), "text").alias("text_b"))
    return texts.mapInArrow(sign, "doc_id long, text_a long, text_b long, bands array<long>")


def shared_buckets(bands: DataFrame) -> DataFrame:
    """``band, doc_id, hub`` of every bucket with several texts, from rows (doc_id, bands) of distinct texts."""
    slots = bands.select("doc_id", F.explode("bands").alias("band"))
    shared = slots.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = materialize(slots.join(shared, "band"))
    reach = buckets.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    ranked = buckets.join(reach, "doc_id").select("band", "doc_id", "reach")
    hubs = ranked.groupBy("band").agg(
        F.max(F.struct("reach", (-F.col("doc_id")).alias("first"))).alias("top"))
    return ranked.join(hubs, "band").select("band", "doc_id", (-F.col("top.first")).alias("hub"))


def unsettled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id, group_id`` of texts that share a bucket with a text of another group, hubs aside."""
    placed = (buckets.where("doc_id != hub").join(groups, "doc_id", "left")
              .select("band", "doc_id", F.coalesce("group_id", "doc_id").alias("group_id")))
    mixed = (placed.groupBy("band").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"))
             .where("low < high").select("band"))
    return placed.join(mixed, "band").select("doc_id", "group_id").distinct()


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """About how many texts have a shingle: counts by the lowest bits of its hash, CELLS in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                shingles, _, _ = weighted_shingles(part.column("text"))
                held += np.bincount((shingles % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(held[cells])], names=["cell", "n"])

    sums = (texts.select("text").mapInArrow(count, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(CELLS, dtype=np.int64)
    counts[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    return counts


def rare_shingles(texts: DataFrame, counts: np.ndarray, similarity: float = SIMILARITY) -> DataFrame:
    """``shingle, doc_id, size, place``: the first shingles of each text from rare to common.

    There are as many as a text of the given similarity cannot all lack. ``size`` is the number of
    the text's shingles.
    """

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shingles, owner, _ = weighted_shingles(part.column("text"))
                ranks = np.lexsort((shingles, counts[(shingles % np.uint64(CELLS)).astype(np.int64)], owner))
                sizes = np.bincount(owner, minlength=len(part))
                size = sizes[owner]
                place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
                first = size - place >= similarity * size - ROUNDING
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingles[ranks][first].view(np.int64)),
                     part.column("doc_id").take(pa.array(owner[first])),
                     pa.array(size[first]), pa.array(place[first])],
                    names=["shingle", "doc_id", "size", "place"])

    return texts.select("doc_id", "text").mapInArrow(order, "shingle long, doc_id long, size long, place long")


def possible_links(rare: DataFrame, groups: DataFrame, similarity: float = SIMILARITY,
                   central: bool = False) -> DataFrame:
    """Pairs (doc_id, hub) of different groups that can be similar enough, from ``rare_shingles``.

    ``groups`` has doc_id and group_id of all texts. With ``central``, only pairs with the text of
    each shingle that has the fewest rarer ones for its size. A shingle's largest group meets only
    texts outside it, so a large group is not paired with itself.
    """
    rows = rare.join(groups, "doc_id")
    by_group = rows.groupBy("shingle", "group_id").agg(F.count("*").alias("n"))
    several = (by_group.groupBy("shingle").agg(F.max(F.struct("n", "group_id")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("shingle", F.col("top.group_id").alias("largest")))
    rows = rows.join(several, "shingle").withColumn("outside", F.col("group_id") != F.col("largest")).drop("largest")

    def enough(common: Column, sizes: Column) -> Column:
        return common * (1 + similarity) >= similarity * sizes - ROUNDING

    short = rows.where(enough(F.col("size") - F.col("place"), 2 * F.col("size")))
    if central:
        short = short.groupBy("shingle").agg(F.min_by(
            F.struct("doc_id", "size", "place", "group_id", "outside"),
            F.struct(F.col("place") / F.col("size"), "doc_id")).alias("of")).select("shingle", "of.*")
    a, b = (lambda name: F.col(f"a.{name}")), (lambda name: F.col(f"b.{name}"))
    fits = ((a("shingle") == b("shingle")) & (a("group_id") != b("group_id")) & (a("size") <= b("size"))
            & enough(F.least(a("size") - a("place"), b("size") - b("place")), a("size") + b("size")))
    pairs = [short.where(one).alias("a").join(rows.where(other).alias("b"), fits)
             .select(F.greatest(a("doc_id"), b("doc_id")).alias("doc_id"), F.least(a("doc_id"), b("doc_id")).alias("hub"))
             for one, other in (("outside", "true"), ("not outside", "outside"))]
    return pairs[0].union(pairs[1]).distinct()


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Jaccard similarity of the shingle sets of two texts, row by row."""
    a, row_a, _ = weighted_shingles(left)
    b, row_b, _ = weighted_shingles(right)
    both = np.sort(np.concatenate([a | (row_a.astype(np.uint64) << np.uint64(44)),
                                   b | (row_b.astype(np.uint64) << np.uint64(44))]))
    twice = both[1:][both[1:] == both[:-1]] >> np.uint64(44)
    common = np.bincount(twice.astype(np.int64), minlength=len(left))
    total = np.bincount(row_a, minlength=len(left)) + np.bincount(row_b, minlength=len(left))
    return common / np.maximum(total - common, 1)


def verified_links(docs: DataFrame, links: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The links whose whole texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                near = similarities(part.column("text"), part.column("hub_text")) >= similarity
                yield part.select(["doc_id", "hub"]).filter(pa.array(near))

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pairs = (links.join(texts, "doc_id")
             .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub"))
    return pairs.select("doc_id", "hub", "text", "hub_text").mapInArrow(compare, "doc_id long, hub long")


def connected(links: DataFrame) -> DataFrame:
    """(doc_id, group_id) of every linked document: the smallest id that links lead to.

    Each pass takes the smallest group among the neighbours and then the group of that group,
    so the number of passes grows with the logarithm of the longest chain. Every pass is
    written to the shared checkpoint folder.
    """
    ends = materialize(links.select("doc_id", F.col("hub").alias("other"))
                       .union(links.select("hub", "doc_id")).distinct())
    groups = materialize(ends.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("group_id")))
    while True:
        around = (ends.join(groups.withColumnRenamed("doc_id", "other"), "other")
                  .groupBy("doc_id").agg(F.min("group_id").alias("near")))
        lower = groups.join(around, "doc_id").select(
            "doc_id", F.col("group_id").alias("old"), F.least("group_id", "near").alias("via"))
        up = groups.select(F.col("doc_id").alias("via"), F.col("group_id").alias("top"))
        passed = materialize(lower.join(up, "via").select(
            "doc_id", "old", F.least("via", "top").alias("group_id")))
        moved = passed.where("group_id != old").count()
        groups = passed.select("doc_id", "group_id")
        if not moved:
            return groups


def completed_links(docs: DataFrame, buckets: DataFrame, links: DataFrame,
                    similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, group_id`` of every linked document, with the links that comparing with hubs leaves out.

    Texts central to a shingle come first: they join most of what belongs together, so that few
    pairs are left for the full join.
    """
    groups = connected(links)
    left = materialize(unsettled(buckets, groups))
    if left.isEmpty():
        return groups
    texts = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(left.select("doc_id"), "doc_id"))
    rare = materialize(rare_shingles(texts, shingle_counts(texts), similarity))
    for central in (True, False):
        placed = left.select("doc_id").join(groups, "doc_id", "left").select(
            "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
        pairs = materialize(possible_links(rare, placed, similarity, central))
        found = materialize(verified_links(texts, pairs, similarity))
        if not found.isEmpty():
            links = links.union(found)
            groups = connected(links)
    return groups


def grouped(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, group_id`` of every document, as in ``near_duplicate_groups``."""
    marks = materialize(signed(docs))
    equal = marks.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("same_as"))
    members = materialize(marks.select("doc_id", "text_a", "text_b").join(equal, ["text_a", "text_b"])
                          .groupBy("doc_id").agg(F.min("same_as").alias("same_as")))
    firsts = members.where("doc_id = same_as").select("doc_id")
    distinct_texts = marks.select("doc_id", "bands").join(firsts, "doc_id").dropDuplicates(["doc_id"])
    buckets = materialize(shared_buckets(distinct_texts))
    links = materialize(buckets.where("doc_id != hub").select("doc_id", "hub").distinct())
    groups = completed_links(docs, buckets, materialize(verified_links(docs, links, similarity)), similarity)
    placed = (members.join(groups.withColumnRenamed("doc_id", "same_as"), "same_as", "left")
              .select("doc_id", F.coalesce("group_id", "same_as").alias("group_id")))
    everyone = docs.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    return materialize(everyone.join(placed, "doc_id", "left")
                       .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id")))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with its group: ``doc_id, group_id, group_size``.

    ``group_id`` is the smallest doc_id of the group; a document without near copies is a group
    of its own, and so is one whose text is null or has no word. Of rows with the same doc_id one
    is returned; rows without a doc_id have no place in the result. Other columns are ignored.
    """
    full = grouped(docs, similarity)
    sizes = full.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return full.join(sizes, "group_id").select("doc_id", "group_id", "group_size")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without those that repeat another: each group keeps the row with its smallest doc_id.

    Columns and their order stay. Rows are told apart by a number that is written with them, so
    different texts are kept even if they share a doc_id. Rows without a doc_id all stay, and so do
    those whose text is null or has no word.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"),
                                   F.struct(*[F.col(f"`{n}`") for n in docs.columns]).alias("doc")))
    known = rows.where("doc.doc_id is not null")
    groups = grouped(known.select(F.col("row").alias("doc_id"), "doc.text"), similarity)
    placed = known.select("row", "doc.doc_id").join(groups.select(F.col("doc_id").alias("row"), "group_id"), "row")
    first = placed.groupBy("group_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    kept = known.join(first, "row", "left_semi").union(rows.where("doc.doc_id is null"))
    return kept.select(*[F.col(f"doc.`{n}`") for n in docs.columns])
