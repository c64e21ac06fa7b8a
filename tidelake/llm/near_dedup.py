"""Near-duplicate texts by min-max hashing.

A document is the set of its five-word shingles. Under each random permutation the signature keeps
both the smallest and the largest shingle, which halves the hash evaluations; each of the two agrees
between two documents with a probability equal to their Jaccard similarity. Documents that agree on a
whole band of values become candidates, and every link is confirmed on the full sets.

A band shared by thousands of near copies is never expanded into pairs. Its members are compared
with one of them at a time, and documents that already belong together are not compared again. What
such rounds leave apart is compared in blocks, inside tasks that return only the links they find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.components import components
from tidelake.llm.storage import rows_of, stored
from tidelake.llm.words import Words, mix, slices
from tidelake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
PERMUTATIONS = 128
BAND_VALUES = 6
BANDS = 2 * PERMUTATIONS // BAND_VALUES
MOST_DIFFERENT_BITS = 64
PAYING_SHARE = 0.2
BLOCK = 512
BITS = ["bits0", "bits1", "bits2", "bits3"]

_RANDOM = np.random.default_rng(7)
_MULTIPLIERS = (_RANDOM.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
_PLACES = (_RANDOM.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
_BAND_NUMBERS = _RANDOM.integers(0, 2**63, BANDS, dtype=np.uint64)
_SHINGLES_AT_ONCE = 1 << 14


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes. A shorter text is one shingle, and a
    text without words has none."""
    words = Words(texts)
    hashes, n = words.hashes, len(words.hashes)
    sums = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_PLACES):
        sums[:max(n - i, 0)] += hashes[i:] * factor
    values, sets = mix(sums), []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(values[start:end - SHINGLE_WORDS + 1]))
        else:
            own = hashes[start:end]
            sets.append(mix(np.array([(own * _PLACES[:len(own)]).sum(dtype=np.uint64)])) if len(own) else own)
    return sets


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets reach the similarity."""
    if min(len(a), len(b)) * 100 < max(len(a), len(b)) * SIMILARITY_PERCENT:
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest shingle under each permutation, side by side."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    most = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for at in range(0, len(shingles), _SHINGLES_AT_ONCE):
        shuffled = shingles[at:at + _SHINGLES_AT_ONCE] * _MULTIPLIERS[:, None]
        np.minimum(least, shuffled.min(axis=1), out=least)
        np.maximum(most, shuffled.max(axis=1), out=most)
    return np.column_stack([least, most]).ravel()


def _bands(signatures: np.ndarray) -> np.ndarray:
    values = mix(signatures[:, :BANDS * BAND_VALUES]).reshape(len(signatures), BANDS, BAND_VALUES)
    factors = _MULTIPLIERS[:BAND_VALUES]
    return mix((values * factors).sum(axis=2, dtype=np.uint64) ^ _BAND_NUMBERS)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, a fingerprint of the whole set, its band keys, and one bit of
    every signature value for estimating similarity."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            signatures = np.array([signature(s) for s in sets])
            full = np.array([len(s) > 0 for s in sets])
            prints = [[int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))] for s in sets]
            bits = np.packbits((mix(signatures) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            bands = _bands(signatures).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, (len(sets) + 1) * BANDS, BANDS, dtype=np.int32),
                                             pa.array(bands.ravel()), mask=pa.array(~full))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "print": pa.array([f"{a:016x}{b:016x}" for a, b in prints]), "bands": lists}
                | {b: pa.array(np.ascontiguousarray(bits[:, i])) for i, b in enumerate(BITS)})

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, print string, bands array<long>, "
                "bits0 long, bits1 long, bits2 long, bits3 long")


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between parts: ``part_a`` and ``part_b`` of the pairs (a, b) whose full shingle sets reach the
    similarity, as a and b."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(iter([whole]), "text_b"):
                sides = []
                for side in "ab":
                    ids = batch.column(side).to_numpy(zero_copy_only=False)
                    _, first, which = np.unique(ids, return_index=True, return_inverse=True)
                    sides.append((shingle_sets(batch.column(f"text_{side}").take(pa.array(first))), which))
                (left, i), (right, j) = sides
                linked = np.array([similar(left[x], right[y]) for x, y in zip(i, j)], dtype=bool)
                yield pa.record_batch({s: batch.column(f"part_{s}") for s in "ab"}).filter(pa.array(linked))

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "part_a", "part_b", "text_a", "text_b") \
        .mapInArrow(check, "a long, b long")


def _pairs(outside: DataFrame) -> DataFrame:
    """Members and hubs that may match by their sizes and by the bits of their signatures."""
    sizes = F.least("doc.size", "hub.size") * 100 >= F.greatest("doc.size", "hub.size") * SIMILARITY_PERCENT
    different = sum((F.bit_count(F.col(f"doc.{b}").bitwiseXOR(F.col(f"hub.{b}"))) for b in BITS), F.lit(0))
    ends = F.struct("doc.node", "doc.part"), F.struct("hub.node", "hub.part")
    return outside.where(sizes & (different <= MOST_DIFFERENT_BITS)) \
        .select(F.least(*ends).alias("one"), F.greatest(*ends).alias("two")).distinct() \
        .select(F.col("one.node").alias("a"), F.col("two.node").alias("b"),
                F.col("one.part").alias("part_a"), F.col("two.part").alias("part_b"))


def link_groups(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Components of the similarity graph over documents with distinct shingle sets.

    ``nodes`` holds node, size, bands and bits; ``texts`` the text of every node. Returns node and part,
    the smallest node of its component, for nodes that share a band with another one.
    """
    member = F.struct("node", "size", *BITS)
    banded = nodes.select(F.explode("bands").alias("band"), member.alias("doc"))
    shared = banded.groupBy("band").agg(F.min("doc.node").alias("low"), F.max("doc.node").alias("high")).where("low != high")
    members = stored(banded.join(shared.select("band"), "band"), "band_members")
    names = members.select("doc.*").distinct()
    texts = stored(texts.join(names.select("node"), "node"), "candidate_texts")
    parts = names.select("node", F.col("node").alias("part"))
    placed = members.select("band", F.struct(F.col("doc.node").alias("part"), "doc.*").alias("doc"))
    turn = 0
    while True:
        outside = _around_hubs(placed, turn)
        candidates = stored(_pairs(outside), "candidates")
        links = stored(confirmed(candidates, texts), "links")
        if links.count() <= PAYING_SHARE * candidates.count():
            break
        parts = stored(_merged(parts, links), "parts")
        placed = members.join(parts.withColumnRenamed("node", "_node"), F.col("doc.node") == F.col("_node")) \
            .select("band", F.struct("part", "doc.*").alias("doc"))
        turn += 1
    families = components(outside.select(F.col("doc.part").alias("a"), F.col("hub.part").alias("b")))
    rest = names.join(parts, "node").join(families.withColumnRenamed("node", "part"), "part").join(texts, "node")
    return _merged(parts, links.unionByName(stored(links_within(rest), "links")))


def _merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` after joining those that ``links`` connect."""
    return parts.join(components(links).withColumnRenamed("node", "part"), "part", "left") \
        .select("node", F.coalesce("component", "part").alias("part"))


def _around_hubs(placed: DataFrame, turn: int) -> DataFrame:
    """Members beside the hub of their band, where both are not known to belong together. A band has a
    new hub every turn."""
    order = F.col("doc.node") if turn == 0 else F.xxhash64("doc.node", F.lit(turn))
    hubs = placed.groupBy("band").agg(F.min(F.struct(order.alias("order"), "doc")).alias("best"),
                                      F.min("doc.part").alias("low"), F.max("doc.part").alias("high")) \
        .where("low != high").select("band", F.col("best.doc").alias("hub"))
    return placed.join(hubs, "band").where("doc.part != hub.part")


def links_within(rest: DataFrame) -> DataFrame:
    """Links between different parts of the same family.

    ``rest`` holds node, part, component (the family), size, bits and text. Families are compared block by
    block, so no task holds a large one; a task returns only the links that join two parts, as pairs of parts.
    """
    sizes = rest.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    blocked = rest.join(sizes, "component").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("node", ignore_index=True)
        bits, size, parts = block[BITS].to_numpy().view(np.uint64), block["size"].to_numpy(), block["part"].to_numpy().copy()
        sets, links = {}, []

        def shingles(i: int) -> np.ndarray:
            if i not in sets:
                sets[i] = shingle_sets(pa.array([block["text"][i]]))[0]
            return sets[i]

        for i in range(len(block) - 1):
            different = np.bitwise_count(bits[i + 1:] ^ bits[i]).sum(axis=1)
            for j in (np.flatnonzero((different <= MOST_DIFFERENT_BITS) & (parts[i + 1:] != parts[i])) + i + 1).tolist():
                if parts[i] != parts[j] and similar(shingles(i), shingles(j)):
                    links.append((parts[i], parts[j]))
                    parts[parts == parts[j]] = parts[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return blocked.select("component", "i", "j", "node", "part", "size", *BITS, "text") \
        .groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least 0.75.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. One row per input row:
    doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept. NULL and empty
    texts link with nothing. Rows that share a doc_id count as one document. A row without doc_id links
    with nothing, is kept, and has a NULL component_id.
    """
    made = stored(sketches(docs), "sketches")
    named = made.where("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = stored(named.groupBy("print").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
        *[F.first(b).alias(b) for b in BITS]), "shingle_sets")
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    parts = link_groups(nodes, texts)
    groups = stored(nodes.select("print", "node").join(parts, "node", "left")
                    .select(F.col("print").alias("_print"), F.coalesce("part", "node").alias("part")), "groups")
    linked = made.join(groups, (F.col("print") == F.col("_print")) & F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), "left")
    component = F.coalesce("part", "doc_id")
    return linked.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all columns."""
    return rows_of(docs, near_duplicates(docs).where("kept"), ["doc_id"])


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
