"""Near-duplicate vectors by NN-descent.

Each vector keeps a short list of near neighbours. The lists start from small random-hyperplane cells and
are refined by joining neighbours with the neighbours of their neighbours. The lists only steer the search:
every link met on the way joins groups, whether or not it fits a list. Each further search looks outside a
vector's own group, so that near copies cannot fill its list, and goes on until no groups merge. Links are
then counted inside the groups, block against block. A sample of vectors is compared with all others to audit
recall, and the search resumes until the audit passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.components import components
from tidelake.llm.storage import stored
from tidelake.sources.tables import read_table

LINK = 0.93
NEAR = 0.8
NEIGHBOURS = 6
CELL = 128
LEAST_TREES = 8
MISSED = 0.01
MOST_ROUNDS = 4
BLOCK = 1024
AUDITED = 100
DRAWN = 1024
RECALL = 0.99


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``unit``, the direction of ``embedding`` as packed doubles, or NULL if the vector is null or zero
    or has a null or non-finite component."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for vector in batch.column("embedding").to_pylist():
                x = np.array([np.nan if v is None else v for v in vector or [0.0]], dtype=float)
                scale = np.abs(x).max(initial=0.0)
                usable = np.isfinite(x).all() and scale > 0
                found.append((x / scale / np.linalg.norm(x / scale)).tobytes() if usable else None)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"), "unit": pa.array(found, pa.binary())})

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        units, f"vec_id {kinds['vec_id']}, label {kinds['label']}, unit binary")


def _matrix(packed) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=float).reshape(len(packed), -1)


def planes_for(n: np.ndarray) -> np.ndarray:
    """Hyperplanes that split ``n`` vectors into cells of about ``CELL``."""
    return np.maximum(0, np.ceil(np.log2(n / CELL))).astype(np.int64)


def trees_for(largest: int) -> int:
    """Trees after which the two ends of a link have shared a cell with a chance of at least 1 - ``MISSED``."""
    together = (1 - np.arccos(LINK) / np.pi) ** float(planes_for(np.array(max(largest, 1))))
    return LEAST_TREES if together == 1 else max(LEAST_TREES, int(np.ceil(np.log(MISSED) / np.log1p(-together))))


def spanning_links(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links, fewer than there are rows, that connect all that a symmetric matrix of links connects."""
    left, a, b = linked.any(axis=1), [], []
    for root in np.flatnonzero(left).tolist():
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            i = reached.pop()
            fresh = np.flatnonzero(linked[i] & left).tolist()
            left[fresh] = False
            a += [i] * len(fresh)
            b += fresh
            reached += fresh
    return a, b


def cell_neighbours(nodes: DataFrame, first_tree: int, trees: int) -> DataFrame:
    """Edges (a, b, similarity) within random cells, between vectors of different ``part``: to the nearest
    ones, and as many links as connect all that are linked there.

    Hyperplanes, more of them for larger labels, split a label into cells of about ``CELL`` vectors. A cell
    that stays larger than ``BLOCK``, as many near copies do, is compared block against block.
    """
    sizes = nodes.groupBy("label", "dims").agg(F.count("*").alias("n"))
    sized = nodes.join(F.broadcast(sizes), ["label", "dims"]) if sizes.count() <= 100_000 else nodes.join(sizes, ["label", "dims"])

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in set(batch.column("dims").to_pylist()):
                own = batch.filter(pa.compute.equal(batch.column("dims"), dims))
                x = _matrix(own.column("unit").to_pylist())
                planes = planes_for(own.column("n").to_numpy())
                for tree in range(first_tree, first_tree + trees):
                    sides = x @ np.random.default_rng([tree, dims]).normal(size=(dims, 40)) > 0
                    code = (sides * (1 << np.arange(40)) * (np.arange(40) < planes[:, None])).sum(axis=1)
                    yield pa.record_batch({"node": own.column("node"), "part": own.column("part"), "label": own.column("label"),
                                           "dims": own.column("dims"), "tree": pa.array(np.full(len(x), tree), pa.int32()),
                                           "code": pa.array(code, pa.int64())})

    label = nodes.schema["label"].dataType.simpleString()
    cells = stored(sized.select("node", "part", "label", "dims", "n", "unit").mapInArrow(
        codes, f"node long, part long, label {label}, dims int, tree int, code long"), "cells")
    mixed = cells.groupBy("label", "dims", "tree", "code").agg(
        F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"), F.min("part").alias("low"), F.max("part").alias("high")) \
        .where("low != high").drop("low", "high")
    dealt = cells.join(mixed, ["label", "dims", "tree", "code"]) \
        .withColumn("own", F.pmod(F.xxhash64("node", "tree"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")) \
        .join(nodes.select("node", "unit"), "node")

    def nearest(cell: pd.DataFrame) -> pd.DataFrame:
        x, node, part = _matrix(cell["unit"].tolist()), cell["node"].to_numpy(), cell["part"].to_numpy()
        cosine = x @ x.T
        cosine[part[:, None] == part] = -1
        k = min(NEIGHBOURS, len(node))
        best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        i, j = spanning_links((cosine >= LINK) | (cosine.T >= LINK))
        a, b = np.concatenate([np.repeat(np.arange(len(node)), k), i]).astype(int), np.concatenate([best.ravel(), j]).astype(int)
        near = np.maximum(cosine[a, b], cosine[b, a])
        return pd.DataFrame({"a": node[a], "b": node[b], "similarity": near})[near >= NEAR]

    return dealt.select("label", "dims", "tree", "code", "i", "j", "node", "part", "unit") \
        .groupBy("label", "dims", "tree", "code", "i", "j").applyInPandas(nearest, "a long, b long, similarity double")


def short_lists(edges: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` most similar neighbours of each vector."""
    ranked = F.slice(F.sort_array(F.collect_set(F.struct("similarity", "b")), asc=False), 1, NEIGHBOURS)
    return edges.groupBy("a").agg(ranked.alias("list")).select("a", F.explode("list").alias("e")).select("a", "e.b", "e.similarity")


def refine(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges from vectors with room in their lists to the neighbours of their neighbours in another ``part``."""
    open_lists = lists.groupBy("a").agg(F.count("*").alias("n"), F.min("similarity").alias("least")) \
        .where((F.col("n") < NEIGHBOURS) | (F.col("least") < LINK)).select("a")
    onward = lists.select(F.col("a").alias("b"), F.col("b").alias("c"))
    pairs = lists.join(open_lists, "a").join(onward, "b").where("a != c").select("a", F.col("c").alias("b")).distinct() \
        .join(lists.select("a", "b"), ["a", "b"], "left_anti")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = (_matrix(batch.column("x").to_pylist()) * _matrix(batch.column("y").to_pylist())).sum(axis=1)
                yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "similarity": pa.array(cosine)}) \
                    .filter(pa.array(cosine >= NEAR))

    x = nodes.select(F.col("node").alias("a"), F.col("part").alias("part_a"), F.col("unit").alias("x"))
    y = nodes.select(F.col("node").alias("b"), F.col("part").alias("part_b"), F.col("unit").alias("y"))
    return pairs.join(x, "a").join(y, "b").where("part_a != part_b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, similarity double")


def count_links(grouped: DataFrame) -> DataFrame:
    """How many vectors each one links with inside its group, copies included.

    ``grouped`` holds node, component, copies and unit. Groups are cut into blocks and compared block against
    block; a task returns one count per vector.
    """
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    spread = grouped.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks"))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    both = spread.select("component", F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("left"), "node", "copies", "unit") \
        .unionByName(spread.select("component", F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("left"), "node", "copies", "unit"))

    def count(block: pd.DataFrame) -> pd.DataFrame:
        own, others = block[block["left"]], block[~block["left"]]
        if not len(own) or not len(others):
            return pd.DataFrame({"node": [], "found": []})
        linked = _matrix(own["unit"].tolist()) @ _matrix(others["unit"].tolist()).T >= LINK
        linked |= own["node"].to_numpy()[:, None] == others["node"].to_numpy()
        return pd.DataFrame({"node": own["node"], "found": linked @ others["copies"].to_numpy()})

    return both.groupBy("component", "i", "j").applyInPandas(count, "node long, found long") \
        .groupBy("node").agg((F.sum("found") - 1).alias("n_links"))


def audit(nodes: DataFrame, counted: DataFrame) -> float:
    """Share of its true links that a vector was found to have, averaged first over each group's sampled vectors,
    then over the groups, so that a large group counts no more than a pair.

    ``counted`` holds node, component and n_links. Vectors are drawn until ``AUDITED`` of them have links to others
    or all were drawn; each draw meets all vectors. Copies of a vector are no evidence. Recall is 1 if no vector of
    the whole table has links.
    """
    turns = stored(nodes.join(counted, "node", "left").withColumn("turn", F.xxhash64("node")), "audited")
    shares, last, more = [], None, True
    while more and len(shares) < AUDITED:
        left = turns if last is None else turns.where(F.col("turn") > last)
        sample = left.orderBy("turn").limit(DRAWN).select("node", "component", "label", "dims", "copies", "unit", "n_links", "turn").collect()
        true = _true_links(nodes, sample)
        shares += [(r["node"] if r["component"] is None else r["component"], ((r["n_links"] or r["copies"] - 1) - r["copies"] + 1) / true[i])
                   for i, r in enumerate(sample) if true.get(i)]
        more = len(sample) == DRAWN
        last = sample[-1]["turn"] if sample else None
    return float(pd.DataFrame(shares, columns=["group", "share"]).groupby("group")["share"].mean().mean()) if shares else 1.0


def _true_links(nodes: DataFrame, sample: list) -> dict[int, int]:
    """How many vectors, copies included, each vector of the sample links with, other than its own copies."""
    kinds, drawn = defaultdict(list), len(sample)
    for i, r in enumerate(sample):
        kinds[r["label"], r["dims"]].append((i, r["node"], r["unit"]))
    shared = nodes.sparkSession.sparkContext.broadcast(dict(kinds))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true = np.zeros(drawn, dtype=np.int64)
        for batch in batches:
            for (label, dims), same in batch.to_pandas().groupby(["label", "dims"]):
                if (label, dims) in shared.value:
                    place, node, unit = zip(*shared.value[label, dims])
                    for at in range(0, len(same), BLOCK):
                        block = same.iloc[at:at + BLOCK]
                        linked = _matrix(unit) @ _matrix(block["unit"].tolist()).T >= LINK
                        linked &= np.array(node)[:, None] != block["node"].to_numpy()
                        true[list(place)] += linked @ block["copies"].to_numpy()
        some = np.flatnonzero(true)
        yield pa.record_batch({"i": pa.array(some, pa.int64()), "links": pa.array(true[some], pa.int64())})

    return dict(nodes.select("node", "label", "dims", "copies", "unit").mapInArrow(compare, "i long, links long")
                .groupBy("i").agg(F.sum("links")).collect())


def search(nodes: DataFrame, first_tree: int, trees: int) -> DataFrame:
    """Links (a, b) between vectors of different ``part``: all that the cells and the refinement of the lists met."""
    found = stored(cell_neighbours(nodes, first_tree, trees), "neighbours")
    lists, met = stored(short_lists(found), "lists"), found
    for _ in range(MOST_ROUNDS):
        fresh = stored(refine(lists, nodes), "refined")
        if not fresh.limit(1).count():
            break
        lists, met = stored(short_lists(lists.unionByName(fresh)), "lists"), met.unionByName(fresh)
    return stored(met.where(F.col("similarity") >= LINK).select("a", "b").distinct(), "links")


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Group vectors of one label that are linked by a cosine of at least 0.93.

    ``vectors`` needs an integer vec_id, label and embedding; other columns are ignored. One row per input row:
    vec_id, n_links, component_id (smallest vec_id reachable) and kept. Vectors without label, or that are
    null, zero or not finite, link with nothing; so do vectors of different lengths.
    """
    rows = stored(unit_vectors(vectors), "units")
    usable = rows.where("unit IS NOT NULL AND label IS NOT NULL AND vec_id IS NOT NULL")
    nodes = stored(usable.groupBy("label", "unit").agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"))
                   .withColumn("dims", (F.length("unit") / 8).cast("int")), "vectors")
    largest = nodes.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    first, trees = 0, trees_for(largest)
    links = search(nodes.withColumn("part", F.col("node")), first, trees)
    while True:
        groups = stored(components(links), "groups")
        first += trees
        placed = stored(nodes.join(groups, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component"), "placed")
        fresh = search(placed, first, trees)
        if fresh.limit(1).count():
            links = links.unionByName(fresh)
            continue
        counted = stored(count_links(nodes.join(groups, "node")), "link_counts")
        if audit(nodes, counted.join(groups, "node")) >= RECALL:
            break
        trees *= 2
    known = stored(nodes.join(groups, "node", "left").join(counted, "node", "left").select(
        "label", "unit", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.col("copies") - 1).alias("n_links")), "known")
    component = F.coalesce("component", "vec_id").cast("long")
    return rows.join(known, ["label", "unit"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its group of near duplicates and its number of links."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
