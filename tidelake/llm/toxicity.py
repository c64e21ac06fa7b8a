"""Toxicity by a weighted finite-state grammar over clauses.

Four small transducers read the words of a clause: hostility (an insult or a threat), its target, negation
and reported speech. Composed, they are one machine that names what a clause does, so "he said you are no
idiot" is told from "you idiot". A document scores by its hostile clauses; the weight of each kind of clause
is fitted on labelled documents, and insults missing from the word list are learned from them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.storage import stored
from tidelake.llm.words import TokenRows, Words, slices
from tidelake.sources.tables import read_table

INSULTS = frozenset(("clown disgusting dumb fool idiot loser moron pathetic scum stupid trash ugly vermin worthless "
                     "dummkopf idiota imbécile crétin estúpido abschaum").split())
THREATS = frozenset("kill murder strangle hang burn shoot stab töten matar tuer".split())
TARGETS = frozenset("you your he she they them him her this these du ihr sie tu vous il elle usted ustedes él ella".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't nicht kein pas jamais nunca".split())
REPORTS = frozenset("said says wrote writes called claimed quoted sagte schrieb dit écrit dijo escribió".split())

INSULT, THREAT, TARGET, NEGATION, REPORT, END = (1 << i for i in range(6))
KINDS = ("insult", "insult at someone", "threat", "threat at someone", "negated", "reported")
FIRST_WEIGHTS = (5.0, 6.0, 0.5, 3.0, 0.5, 0.5)
FIRST_BIAS = -2.5
SAMPLE_DOCS = 20_000
MOST_LEARNED = 500
LEAST_SEEN = 12
PURITY = 0.9

_LETTERS = regex.compile(r"[\p{L}'’]+")


def hostility(state: int, word: int) -> int:
    """0 until an insult (1) or a threat (2) comes."""
    return 2 if word & THREAT and state == 0 else 1 if word & INSULT else state


def addressee(state: int, word: int) -> int:
    """1 once somebody is meant."""
    return 1 if word & TARGET else state


def negated(state: int, word: int) -> int:
    """1 after a negation, 2 if hostility follows it."""
    return 1 if word & NEGATION and state == 0 else 2 if state == 1 and word & (INSULT | THREAT) else state


def reported(state: int, word: int) -> int:
    """1 after a word that reports speech, 2 if hostility follows it."""
    return 1 if word & REPORT and state == 0 else 2 if state == 1 and word & (INSULT | THREAT) else state


def compose() -> tuple[np.ndarray, np.ndarray]:
    """The product of the four machines: the next state by state and word class, and the kind of clause
    that each state means (-1: not hostile)."""
    states = list(product(range(3), range(2), range(3), range(3)))
    number = {s: i for i, s in enumerate(states)}
    moves = np.array([[number[hostility(h, w), addressee(a, w), negated(n, w), reported(r, w)] for w in range(END)]
                      for h, a, n, r in states])
    kinds = np.array([-1 if not h else 5 if r == 2 else 4 if n == 2 else 2 * (h - 1) + a for h, a, n, r in states])
    return moves, kinds


_MOVES, _KINDS = (x.tolist() for x in compose())


class Grammar:
    """Word classes, with learned insults added to the word list."""

    def __init__(self, learned: frozenset[str]) -> None:
        self.key, self.insults = uuid.uuid4().hex, INSULTS | learned

    def classify(self, token: str) -> np.ndarray:
        """Classes of a token as bits; ``END`` if it ends a clause."""
        bits = END if token[-1] in ".!?;:" else 0
        for word in _LETTERS.findall(token.lower()):
            bits |= INSULT * (word in self.insults) | THREAT * (word in THREATS) | TARGET * (word in TARGETS) \
                | NEGATION * (word in NEGATIONS) | REPORT * (word in REPORTS)
        return np.array([bits], dtype=np.uint8)


def clause_counts(classes: np.ndarray) -> list[int]:
    """How many clauses of each kind a document has."""
    counts, state = [0] * len(KINDS), 0
    for word in classes[classes > 0].tolist():
        state = _MOVES[state][word & (END - 1)]
        if word & END:
            if _KINDS[state] >= 0:
                counts[_KINDS[state]] += 1
            state = 0
    if _KINDS[state] >= 0:
        counts[_KINDS[state]] += 1
    return counts


_TOKENS = TokenRows()


def count_clauses(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``clauses``, the clause counts by kind, to doc_id and text; NULL texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), positions=True)
            rows, which = _TOKENS.of(shared.value.key, words, shared.value.classify)
            classes = np.frombuffer(b"".join(rows), np.uint8)[which]
            hostile = np.concatenate([[0], np.cumsum((classes & (INSULT | THREAT)) > 0)])[words.bounds]
            counts = [clause_counts(classes[a:b]) if h else [0] * len(KINDS)
                      for a, b, h in zip(words.bounds, words.bounds[1:], np.diff(hostile))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "clauses": pa.array(counts, pa.list_(pa.int32()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, clauses array<int>")


def _word_pairs(texts: DataFrame) -> DataFrame:
    """Every word with the one before it."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit("\\p{L}+"), F.lit(0))
    return texts.select(tokens.alias("t")).select(F.explode(F.arrays_zip(
        F.slice("t", F.lit(2), F.size("t")).alias("word"), F.col("t").alias("before"))).alias("p")) \
        .select("p.*").where("word IS NOT NULL")


def learned_insults(labelled: DataFrame) -> frozenset[str]:
    """Words that mark toxic documents, of at most ``MOST_LEARNED``. A word counts once for each word it
    follows, so copies of one toxic text teach nothing about its other words.

    Only words common in toxic documents are looked up in the others, where a sketch of a few hundred
    bytes counts what they follow; the words of clean texts are never shuffled.
    """
    toxic = stored(_word_pairs(labelled.where("toxic = 1")).distinct().groupBy("word").agg(F.count("*").alias("toxic"))
                   .where(F.col("toxic") >= LEAST_SEEN), "toxic_words")
    clean = _word_pairs(labelled.where("toxic = 0")).join(toxic.select("word"), "word") \
        .groupBy("word").agg(F.approx_count_distinct("before").alias("clean"))
    marks = toxic.join(clean, "word", "left").where(F.col("toxic") >= PURITY * (F.col("toxic") + F.coalesce("clean", F.lit(0))))
    return frozenset(r["word"] for r in marks.orderBy(F.desc("toxic"), "word").limit(MOST_LEARNED).collect())


def fit_weights(clauses: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic weights of the clause kinds and a bias; without examples the first weights stay."""
    first = np.array([*FIRST_WEIGHTS, FIRST_BIAS])
    x, weights = np.column_stack([np.log1p(clauses), np.ones(len(clauses))]), first.copy()
    for _ in range(500):
        chance = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (chance - toxic) + 0.5 * (weights - first)
        curvature = (x * (chance * (1 - chance))[:, None]).T @ x + 0.5 * np.eye(len(first))
        step = np.linalg.solve(curvature, gradient)
        weights -= np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return np.append(np.maximum(weights[:-1], 0), min(weights[-1], -0.5))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, from 0 to 1: columns doc_id, clauses and score.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1; NULL is ignored). The grammar learns
    from a sample of at most about ``SAMPLE_DOCS`` labelled documents; every whole text is scored. A NULL or
    empty text gets the lowest score. Repeated rows are scored alike.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    n = known.count()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    chosen = F.broadcast(known.where(chance * n < SAMPLE_DOCS))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id")
    grammar = Grammar(learned_insults(sample))
    rows = count_clauses(sample, grammar).join(chosen, "doc_id").select("clauses", "toxic").collect()
    clauses = np.array([r["clauses"] for r in rows], dtype=float).reshape(-1, len(KINDS))
    weights = fit_weights(clauses, np.array([r["toxic"] for r in rows], dtype=float))
    evidence = sum((F.log1p(F.get("clauses", F.lit(i))) * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return count_clauses(docs, grammar).withColumn("score", 1 / (1 + F.exp(-evidence)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the ids teaches nothing."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
