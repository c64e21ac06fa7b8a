"""Pack tokenized documents into sequences of a fixed length, best fit first.

Best-fit decreasing takes documents from long to short and puts each into the open sequence with the
least room that still holds it. Documents of one length are interchangeable, so the plan needs only
the number of pieces of each length: at most ``capacity`` counters, however large the corpus. A
segment tree over remaining capacities finds the tightest open sequences in logarithmic time. Every
piece then finds its place by its length and its number among pieces of that length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.storage import stored
from tidelake.llm.tokens import word_tokenizer
from tidelake.llm.words import slices
from tidelake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
TOKENIZER_FILE = "word_bpe_49k.json"


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree that marks the capacities in use."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.used[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def add(self, room: int, first: int, n: int) -> None:
        """``n`` sequences numbered from ``first`` have ``room`` tokens left."""
        self.runs[room].append((first, n))
        self._mark(room)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Remove up to ``most`` consecutively numbered sequences with ``room`` tokens left."""
        first, n = self.runs[room].pop()
        if n > most:
            self.runs[room].append((first + most, n - most))
        self._mark(room)
        return first, min(n, most)

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity in use that is at least ``length``."""
        node = length + self.leaves
        if self.used[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Returns runs (length, number, sequence, offset): the piece with that number among those of its
    length opens the run, and later numbers follow in later sequences at the same offset.
    """
    bins, opened, runs = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        number = 0
        while number < counts[length]:
            left = counts[length] - number
            room = bins.tightest(length)
            if room is None:
                new = -(-left // (capacity // length))
                bins.add(capacity, opened, new)
                opened += new
                room = capacity
            sequence, n = bins.take(room, left)
            runs.append((length, number, sequence, capacity - room))
            if room > length:
                bins.add(room - length, sequence, n)
            number += n
    return runs


def numbers_within(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number each value among its equals, going on from the counts in ``seen``, which are updated."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(values) else order
    sizes = np.diff(np.append(starts, len(values)))
    numbers = np.empty(len(values), dtype=np.int64)
    numbers[order] = np.arange(len(values)) - np.repeat(starts, sizes) + seen[ordered]
    np.add.at(seen, values, 1)
    return numbers


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text is the
    end-of-text token alone. One row per piece: doc_id, piece (from 0), start (tokens of the document
    before it), length, ids (binary, little-endian unsigned 32-bit), and part and nth, which number
    the pieces of one length within one task. Repeated rows are packed as often as they occur.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen = word_tokenizer(tokenizer_path), np.zeros(capacity + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in slices(batches, "text"):
            ids, bounds = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], END_OF_TEXT)
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            edges = np.append(bounds[doc] + start, bounds[-1]).astype(np.int32) * 4
            data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(edges), pa.py_buffer(ids.tobytes())])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids": data,
                "part": pa.array(np.full(len(doc), part), pa.int64()),
                "nth": pa.array(numbers_within(length, seen), pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, part long, nth long")


def place(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, and drop ``part`` and ``nth``.

    Only one counter per length reaches the driver. An empty table stays empty.
    """
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = stored(counts.withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0))), "packing")
    totals = {r["length"]: r["n"] for r in shifts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(best_fit_decreasing(totals, capacity), dtype=np.int64).reshape(-1, 4)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    first_of = np.searchsorted(runs[:, 0], np.arange(capacity + 2))
    plan = pieces.sparkSession.sparkContext.broadcast((runs, first_of))
    numbered = pieces.join(shifts.drop("n"), ["length", "part"]) \
        .withColumn("number", F.col("shift") + F.col("nth")).drop("shift", "part", "nth")
    fields = [f for f in numbered.schema.fields if f.name != "number"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, first_of = plan.value
        span = np.int64(1) << np.int64(42)
        keys = runs[:, 0] * span + runs[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            at = np.searchsorted(keys, length * span + number, side="right") - 1
            columns = {f.name: batch.column(f.name) for f in fields}
            yield pa.record_batch(columns | {
                "sequence_id": pa.array(runs[at, 2] + number - runs[at, 1], pa.int64()),
                "offset": pa.array(runs[at, 3], pa.int64())})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return numbered.mapInArrow(assign, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents with their place in packed sequences and a checksum of their ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(docs, path, capacity).withColumn("ids_crc32", F.crc32("ids"))
    packed = place(stored(pieces.drop("ids"), "pieces"), capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of at most 2048 tokens: where each piece lies, and its checksum."""
    return pack_documents(read_table(spark, data_dir, "documents"))
