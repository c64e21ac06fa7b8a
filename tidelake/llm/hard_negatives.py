"""Hard negatives: for an anchor and a row of its label, rows of other labels that score nearly as high.

Anchors are joined by a spanning tree: a root, hubs near it, and every other anchor at its nearest hub. The scores
of a row with two anchors differ by no more than the distance of the anchors times the length of the row's vector.
So a row's score with the root bounds its scores with all anchors below a hub, and its score with the hub bounds
those with the anchors at that hub, closer. Only rows whose bounds meet a score window there are scored again.

The rows stay where they are. Anchors are sent to them in groups of a fixed size, so a broadcast never grows with
the data. Each task keeps the best few rows for each window and returns no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.storage import stored, temporary_folder

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
SCALE = 256
GROUP = 1 << 14
BLOCK = 1 << 14
_NONE = -(2**62)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, label, embedding) that have an id, a label and a vector of finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return vectors.select("vec_id", "label", "embedding") \
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix, each component x as floor(SCALE * x). Sums of products of
    whole numbers do not depend on their order, so equal scores are equal everywhere."""
    return np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1))


class AnchorTree:
    """Anchors of one vector length with their score windows, as a spanning tree of a root, hubs and leaves."""

    def __init__(self, anchors: list[Row]) -> None:
        self.ids = np.array([r["vec_id"] for r in anchors], dtype=np.int64)
        self.labels = np.array([r["label"] for r in anchors], dtype=np.int64)
        self.vectors = whole_numbers(pa.array([r["embedding"] for r in anchors], pa.list_(pa.float64())))
        windows = max(len(r["windows"]) for r in anchors)
        self.low, self.high = np.full((len(anchors), windows), 2**62), np.full((len(anchors), windows), _NONE)
        for i, r in enumerate(anchors):
            for j, w in enumerate(r["windows"]):
                self.low[i, j], self.high[i, j] = w["low"], w["high"]
        self.root = self.vectors[0]
        to_root = edges = np.linalg.norm(self.vectors - self.root, axis=1)
        nearest, hubs = np.zeros(len(anchors), dtype=np.int64), [0]
        while len(hubs) < len(anchors) ** 0.5 and edges.max() > 0:  # the anchor farthest from all hubs is the next one
            hubs.append(int(edges.argmax()))
            distances = np.linalg.norm(self.vectors - self.vectors[hubs[-1]], axis=1)
            nearest[distances < edges] = len(hubs) - 1
            edges = np.minimum(edges, distances)
        self.hubs = [(self.vectors[hub], float(to_root[hub]), float(edges[nearest == h].max()), np.flatnonzero(nearest == h))
                     for h, hub in enumerate(hubs)]


class Best:
    """The best ``most`` rows found for each window of each anchor, by score and then by smaller id."""

    def __init__(self, tree: AnchorTree, most: int) -> None:
        self.tree, self.most = tree, most
        self.scores = np.full((*tree.low.shape, most), _NONE)
        self.rows = np.full((*tree.low.shape, most), _NONE)

    def needed(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of these anchors, the least and the greatest score that could still enter a window."""
        low = np.maximum(self.tree.low[anchors], self.scores[anchors].min(axis=-1))
        return low.min(axis=1), self.tree.high[anchors].max(axis=1)

    def add(self, anchor: int, scores: np.ndarray, rows: np.ndarray) -> None:
        """Offer rows in order of their ids to all windows of an anchor."""
        for j, (low, high) in enumerate(zip(self.tree.low[anchor], self.tree.high[anchor])):
            within = np.flatnonzero((scores >= max(low, self.scores[anchor, j].min())) & (scores <= high))
            if not len(within):
                continue
            if len(within) > self.most:  # all above the last score that fits, then as many of that score
                last = -np.partition(-scores[within], self.most - 1)[self.most - 1]
                above, equal = within[scores[within] > last], within[scores[within] == last]
                within = np.concatenate([above, equal[:self.most - len(above)]])
            all_scores = np.concatenate([self.scores[anchor, j], scores[within]])
            all_rows = np.concatenate([self.rows[anchor, j], rows[within]])
            best = np.lexsort((all_rows, -all_scores))[:self.most]
            self.scores[anchor, j], self.rows[anchor, j] = all_scores[best], all_rows[best]

    def offer(self, rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool) -> None:
        """Score a block of rows, sorted by id, where the bounds of the tree meet a window."""
        tree = self.tree
        lengths = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-9) + 1e-9
        at_root = vectors @ tree.root
        for hub, to_root, reach, anchors in tree.hubs:
            low, high = self.needed(anchors)
            slack = (to_root + reach) * lengths
            near = np.flatnonzero((at_root + slack >= low.min()) & (at_root - slack <= high.max()))
            at_hub = vectors[near] @ hub
            slack = reach * lengths[near]
            near = near[(at_hub + slack >= low.min()) & (at_hub - slack <= high.max())]
            scores = (tree.vectors[anchors] @ vectors[near].T).astype(np.int64)
            same = tree.labels[anchors, None] == labels[near]
            wanted = same & (tree.ids[anchors, None] != rows[near]) if same_label else ~same
            of, found = np.nonzero(wanted & (scores >= low[:, None]) & (scores <= high[:, None]))
            edges = np.searchsorted(of, np.arange(len(anchors) + 1))
            for n in np.flatnonzero(np.diff(edges)).tolist():
                own = found[edges[n]:edges[n + 1]]
                self.add(anchors[n], scores[n, own], rows[near[own]])

    def table(self) -> pa.RecordBatch:
        """Everything found: anchor_id, window (its number), vec_id and score."""
        anchor, window, place = np.nonzero(self.rows != _NONE)
        return pa.record_batch({"anchor_id": self.tree.ids[anchor], "window": pa.array(window, pa.int32()),
                                "vec_id": self.rows[anchor, window, place], "score": self.scores[anchor, window, place]})


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows in blocks of one vector length, each sorted by id: that length, ids, labels and vectors."""
    waiting, n = [], 0

    def merged() -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        table = pa.Table.from_batches(waiting).sort_by("vec_id").combine_chunks()
        sizes = pc.list_value_length(table["embedding"])
        for dims in pc.unique(sizes).to_pylist():
            own = table.filter(pc.equal(sizes, dims)).combine_chunks()
            yield (dims, own["vec_id"].to_numpy(), own["label"].to_numpy(), whole_numbers(own["embedding"].combine_chunks()))

    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        if n >= BLOCK:
            yield from merged()
            waiting, n = [], 0
    if n:
        yield from merged()


def best_in_windows(vectors: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """The ``most`` highest scoring rows in each score window of each anchor: anchor_id, window, vec_id, score.

    ``anchors`` has vec_id, label, embedding and windows, an array of (low, high). Rows have the anchor's label,
    without the anchor itself, or another label. Vectors are compared with those of the same length only.
    """
    spark, found = vectors.sparkSession, temporary_folder(vectors.sparkSession, "windows")
    schema = "anchor_id long, window int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(found)
    for group in _groups(anchors):
        by_length: dict[int, list[Row]] = {}
        for r in group:
            by_length.setdefault(len(r["embedding"]), []).append(r)
        trees = spark.sparkContext.broadcast({dims: AnchorTree(own) for dims, own in by_length.items()})

        def search(batches: Iterator[pa.RecordBatch], trees=trees) -> Iterator[pa.RecordBatch]:
            best = {dims: Best(tree, most) for dims, tree in trees.value.items()}
            for dims, *block in blocks(batches):
                if dims in best:
                    best[dims].offer(*block, same_label)
            yield from (b.table() for b in best.values())

        vectors.mapInArrow(search, schema).write.mode("append").parquet(found)
        trees.destroy()
    rank = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return spark.read.schema(schema).parquet(found).withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= most)


def _groups(anchors: DataFrame) -> Iterator[list[Row]]:
    """Anchors in lists of at most ``GROUP``, fetched one partition after another."""
    group = []
    for r in anchors.toLocalIterator():
        group.append(r)
        if len(group) == GROUP:
            yield group
            group = []
    if group:
        yield group


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Negatives for each anchor and positive, hardest first.

    ``vectors`` needs integer ``vec_id`` and ``label``, and ``embedding``; other columns are ignored. Rows with a
    null in one of them, or with an empty vector or one that holds a null or non-finite component, take no part.
    Anchors are the rows whose ``vec_id`` is divisible by ``every``; of rows that repeat an anchor's id, the one of
    the least label and vector is the anchor. A score is the inner product of two vectors whose components are
    whole 256ths; it is exact while it fits in 53 bits. Equal scores go by smaller ``vec_id``. An anchor's positives
    are its best ``positives`` other rows of the same label. Negatives are the best rows of other labels that score
    from ``least_percent`` percent of the positive's score to all of it, so a positive below zero has none. Repeated
    rows count as often as they occur. An empty table gives no rows.

    One row per negative: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    usable = usable_vectors(vectors)
    chosen = usable.where(F.col("vec_id") % every == 0).groupBy("vec_id") \
        .agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.label", "own.embedding")
    anywhere = F.array(F.struct(F.lit(-(2**61)).alias("low"), F.lit(2**61).alias("high")))
    found = best_in_windows(usable, chosen.withColumn("windows", anywhere), positives, same_label=True)
    nearest = stored(found.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"),
                                  F.col("score").alias("positive_score")), "positives")
    low = F.ceil(F.col("positive_score") * least_percent / F.lit(100)).alias("low")
    windows = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("window", low, F.col("positive_score").alias("high")))).alias("windows"))
    hard = best_in_windows(usable, chosen.join(windows, "vec_id"), negatives, same_label=False)
    return nearest.join(hard, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
