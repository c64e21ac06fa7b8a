"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

Every word and word pair of the training texts is counted. A count is quantised to half powers of two, and
an n-gram of level q enters the filter q times, once for each level up to its own. Probing level after level
until one is missing finds the count again. The filter grows with the corpus, so it is never in one place:
n-grams are dealt to segments by their hash, and each segment is one part of the filter with room for all of them.

Texts are read once, in portions. A portion asks each segment once for each of its distinct n-grams, in the
same message that brings the segment their counts, and gets back one level for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from tidelake.llm.storage import shuffle_partitions, stored
from tidelake.llm.words import Words, mix, slices
from tidelake.sources.tables import read_table

FILTER_BYTES = 1 << 25
BITS_PER_ENTRY = 10
PROBES = 5
TOKENS_AT_ONCE = 1 << 21
PROBED_AT_ONCE = 1 << 17
PAIR_SHARES = (0.01, 0.5, 0.9)

_END = np.uint64(0xA5A5F00D12345677)
_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xC2B2AE3D27D4EB4F)
_PAIR = np.uint64(0xFFFFFFFFFFFF0000)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the bounds of the texts."""
    return np.insert(words.hashes, words.bounds[1:], _END), words.bounds + np.arange(len(words.bounds))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A key of 48 bits, the upper ones, for each token with the one before it; texts follow each other, so a
    first word follows an end."""
    before = np.concatenate([[_END], tokens[:-1]])
    return mix(before * _LEFT + tokens * _RIGHT) & _PAIR


def _pair_bytes(pairs: np.ndarray) -> bytes:
    return pairs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _pairs_of(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64)


class Portion:
    """Some texts in one row: the hashes of their distinct words, frequent ones first, and every token as a place
    in that list."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.doc_ids, self.learned, self.sizes = (row.column(c).flatten() for c in ("doc_ids", "learned", "sizes"))
        self.sizes = self.sizes.to_numpy()
        self.words = np.frombuffer(row.column("words")[0].as_py(), "<u8")
        planes = pa.decompress(row.column("places")[0].as_py(), 4 * int(self.sizes.sum()), "zstd")
        self.places = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()

    @staticmethod
    def row(number: int, texts: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """The row of texts given as ids, whether to learn from them, their sizes and their tokens."""
        doc_ids, learned, sizes, tokens = zip(*texts)
        sizes, whole = np.concatenate(sizes), [0, sum(map(len, doc_ids))]
        words, which, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order, place = np.argsort(-counts, kind="stable"), np.empty(len(words), "<u4")
        place[order] = np.arange(len(words))
        planes = place[which].view(np.uint8).reshape(-1, 4).T.tobytes()
        learned = pa.concat_arrays(learned)
        return pa.record_batch({
            "portion": pa.array([number]), "n_tokens": pa.array([int(sizes.sum())]),
            "n_learned": pa.array([int(sizes[learned.to_numpy(zero_copy_only=False)].sum())]),
            "doc_ids": pa.ListArray.from_arrays(whole, pa.concat_arrays(doc_ids)), "learned": pa.ListArray.from_arrays(whole, learned),
            "sizes": pa.ListArray.from_arrays(whole, pa.array(sizes, pa.int64())), "words": pa.array([words[order].astype("<u8").tobytes()]),
            "places": pa.array([pa.compress(planes, "zstd", asbytes=True)])})


def portions(docs: DataFrame, learned: Column) -> DataFrame:
    """Documents in portions of about ``TOKENS_AT_ONCE`` tokens; the model learns from those that are ``learned``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, n = TaskContext.get().partitionId() << 32, [], 0
        for batch in slices(batches, "text", 1 << 20):
            tokens, bounds = _tokens(Words(batch.column("text")))
            held.append((batch.column("doc_id"), batch.column("learned"), np.diff(bounds), tokens))
            n += len(tokens)
            if n >= TOKENS_AT_ONCE:
                yield Portion.row(number, held)
                number, held, n = number + 1, [], 0
        if held:
            yield Portion.row(number, held)

    schema = StructType().add("portion", LongType()).add("n_tokens", LongType()).add("n_learned", LongType()) \
        .add("doc_ids", ArrayType(docs.schema["doc_id"].dataType)).add("learned", ArrayType(BooleanType())) \
        .add("sizes", ArrayType(LongType())).add("words", BinaryType()).add("places", BinaryType())
    return docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(read, schema)


def count_ngrams(texts: DataFrame, segments: int) -> DataFrame:
    """The distinct words and pairs of each portion, packed by segment, with their counts in texts to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                portion = Portion(batch.slice(i, 1))
                learned = np.repeat(portion.learned.to_numpy(zero_copy_only=False), portion.sizes)
                order = np.argsort(portion.words)
                words = portion.words[order]
                word_counts = np.bincount(portion.places[learned], minlength=len(words))[order]
                pairs = np.sort(_pairs(portion.words[portion.places]) | learned)
                first = np.flatnonzero(np.concatenate([[True], (pairs[1:] ^ pairs[:-1]) > 1]))
                pair_counts, pairs = np.add.reduceat(pairs & np.uint64(1), first), pairs[first] & _PAIR
                columns = {"portion": pa.array([batch.column("portion")[i].as_py()] * segments), "segment": pa.array(range(segments), pa.int32())}
                for name, keys, data, size in (("words", words, words.tobytes(), 8), ("word_counts", words, word_counts.astype("<u4").tobytes(), 4),
                                               ("pairs", pairs, _pair_bytes(pairs), 6), ("pair_counts", pairs, pair_counts.astype("<u4").tobytes(), 4)):
                    edges = size * np.searchsorted(_segment(keys, segments), np.arange(segments + 1))
                    columns[name] = pa.array([data[a:b] for a, b in zip(edges, edges[1:])], pa.binary())
                yield pa.record_batch(columns)

    return texts.select("portion", "doc_ids", "learned", "sizes", "words", "places").mapInArrow(
        count, "portion long, segment int, words binary, word_counts binary, pairs binary, pair_counts binary")


def levels(counts: np.ndarray) -> np.ndarray:
    """Quantised counts: 1 for 1, 3 for 2 and so on, two levels for each doubling."""
    return 1 + np.floor(2 * np.log2(counts)).astype(np.int64)


_LEVELS = np.arange(256)
_ESTIMATES = np.where(_LEVELS > 0, 2.0 ** ((_LEVELS - 1) / 2) * np.where(_LEVELS > 4, 2 ** 0.25, 1), 0.0)


def _positions(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    hashes = mix(keys + _LEFT * np.asarray(level, dtype=np.uint64))
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes + step * np.arange(PROBES, dtype=np.uint64)[:, None]) % np.uint64(bits)).astype(np.int64)


def _pieces(keys: np.ndarray) -> Iterator[slice]:
    return (slice(a, a + PROBED_AT_ONCE) for a in range(0, len(keys), PROBED_AT_ONCE))


def fill_segment(keys: np.ndarray, counts: np.ndarray, least_bits: int) -> np.ndarray:
    """One segment of the filter, with room for all its n-grams and at least ``least_bits`` bits."""
    entry = levels(counts)
    table = np.zeros(-(-max(least_bits, BITS_PER_ENTRY * int(entry.sum()), 8) // 8) * 8, dtype=np.uint8)
    for level in range(1, int(entry.max(initial=0)) + 1):
        left = keys[entry >= level]
        for piece in _pieces(left):
            table[_positions(left[piece], level, len(table))] = 1
    return np.packbits(table)


def find_levels(segment: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Levels by repeated membership probes: the last one found, 0 if the first is missing."""
    found = np.zeros(len(keys), dtype=np.uint8)
    for piece in _pieces(keys):
        left, level = np.arange(len(keys))[piece], 0
        while len(left):
            level += 1
            at = _positions(keys[left], level, 8 * len(segment))
            left = left[((segment[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0)]
            found[left] = level
    return found


def look_up(counted: DataFrame, segments: int) -> DataFrame:
    """Add up the counts of each segment, fill its part of the filter, and answer every portion from it: levels of its
    words and pairs, and exact counts of its words. ``distinct`` adds up to the number of different learned words."""
    least_bits = FILTER_BYTES * 8 // segments // 8 * 8

    def answer(asked: pa.Table) -> pa.Table:
        keys, which, totals, sizes = {}, {}, {}, {}
        for name, read in (("word", lambda data: np.frombuffer(data, "<u8")), ("pair", _pairs_of)):
            keys[name], which[name] = np.unique(read(b"".join(asked[f"{name}s"].to_pylist())), return_inverse=True)
            counts = asked[f"{name}_counts"]
            sizes[name] = np.concatenate([[0], np.cumsum(pc.binary_length(counts).to_numpy() // 4, dtype=np.int64)])
            counts = np.frombuffer(b"".join(counts.to_pylist()), "<u4")
            totals[name] = np.bincount(which[name], weights=counts, minlength=len(keys[name])).astype("<i8")
        both, counts = (np.concatenate([x["word"], x["pair"]]) for x in (keys, totals))
        known = counts > 0
        found = find_levels(fill_segment(both[known], counts[known], least_bits), both)
        n = len(keys["word"])

        def packed(values: np.ndarray, name: str) -> pa.Array:
            data, edges = values[which[name]].tobytes(), sizes[name] * values.itemsize
            return pa.array([data[a:b] for a, b in zip(edges, edges[1:])], pa.binary())

        distinct = np.zeros(asked.num_rows, np.int64)
        distinct[0] = np.count_nonzero(totals["word"])
        return pa.table({"portion": asked["portion"], "segment": asked["segment"], "distinct": distinct, "word_counts": packed(totals["word"], "word"),
                         "word_levels": packed(found[:n], "word"), "pair_levels": packed(found[n:], "pair")})

    return counted.groupBy("segment").applyInArrow(
        answer, "portion long, segment int, distinct long, word_counts binary, word_levels binary, pair_levels binary")


def _scores(texts: DataFrame) -> DataFrame:
    """Learn from ``portions`` of texts and score them; those with a number below 0 are only learned from."""
    texts = stored(texts, "portions")
    sums = texts.agg(F.sum("n_tokens").alias("all"), F.sum("n_learned").alias("learned")).first()
    segments = max(shuffle_partitions(texts.sparkSession), (sums["all"] or 0) // TOKENS_AT_ONCE)
    answers = stored(look_up(count_ngrams(texts, segments), segments), "levels")
    total, distinct = sums["learned"] or 0, answers.agg(F.sum("distinct")).first()[0] or 0

    def score(row: pa.Table, answers: pa.Table) -> pa.Table:
        portion, answers = Portion(row.combine_chunks().to_batches()[0]), answers.sort_by("segment")
        exact, word_levels, pair_levels = (np.frombuffer(b"".join(answers[name].to_pylist()), kind) for name, kind in (
            ("word_counts", "<i8"), ("word_levels", np.uint8), ("pair_levels", np.uint8)))
        places, at = portion.places, np.argsort(np.argsort(portion.words))
        exact, counts = exact[at], _ESTIMATES[word_levels[at]]
        pair_levels = pair_levels[np.unique(_pairs(portion.words[places]), return_inverse=True)[1]]
        single = ((counts + 1) / (total + distinct + 1))[places]
        paired = np.minimum(_ESTIMATES[pair_levels] / np.maximum(counts, 1)[np.roll(places, 1)], 1.0)
        starts = np.cumsum(portion.sizes) - portion.sizes
        logs = np.array([np.add.reduceat(np.log10((1 - share) * single + share * paired), starts) for share in PAIR_SHARES])
        best = logs.max(axis=0)
        return pa.table({
            "doc_id": portion.doc_ids, "n_tokens": portion.sizes, "n_known": np.add.reduceat((exact > 0).astype(np.int64)[places], starts),
            "train_tokens": np.full(len(starts), total, np.int64),
            "base_score": np.add.reduceat(np.log10((exact + 1) / (total + distinct + 1))[places], starts),
            "score": best + np.log10(np.mean(10.0 ** (logs - best), axis=0))})

    schema = StructType().add("doc_id", texts.schema["doc_ids"].dataType.elementType).add("n_tokens", "long").add("n_known", "long") \
        .add("train_tokens", "long").add("base_score", "double").add("score", "double")
    return texts.where("portion >= 0").groupBy("portion").cogroup(answers.where("portion >= 0").groupBy("portion")).applyInArrow(score, schema)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score documents by a model of the ``training`` texts.

    Both need ``text``, ``docs`` also ``doc_id``; other columns are ignored. NULL texts count as empty and have
    the end token alone. One row per input row: doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (exact add-one word model) and score (a mixture of models that trust pairs to
    different degrees), both log10 probabilities.
    """
    taught = training.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text")
    return _scores(portions(docs, F.lit(False)).union(
        portions(taught, F.lit(True)).withColumn("portion", -1 - F.col("portion"))))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by a model that never saw a seventh of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return _scores(portions(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
