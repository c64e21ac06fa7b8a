"""Language identification by words first, then by ever shorter character n-grams.

A word that the training texts know scores by its frequency in each language. Of an unseen word,
every position scores by the longest n-gram that starts there and is known, from four letters down to
one. The model is fitted on a bounded sample of labelled documents, so it fits every worker's memory;
prediction reads every whole text.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidelake.llm.storage import free_names
from tidelake.llm.words import TokenRows, Words, slices
from tidelake.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 2_000
LONGEST_GRAM = 4

_LETTERS = regex.compile(r"\p{L}+")


def training_rows(docs: DataFrame) -> DataFrame:
    """Labelled documents that may teach the model: a third of the ids is held out."""
    return docs.where("text IS NOT NULL AND lang IS NOT NULL AND pmod(crc32(cast(doc_id AS string)), 3) != 1")


def term_counts(labelled: DataFrame) -> DataFrame:
    """Words and character n-grams of a sample of about ``SAMPLE_PER_LANGUAGE`` documents of each language.

    One row per lang, size and term: words have size 0 and count each time they occur, n-grams have their length
    and count once for each distinct word, which stands between spaces.
    """
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = labelled.join(F.broadcast(sizes), "lang").where(chance * F.col("n") < SAMPLE_PER_LANGUAGE)
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit("\\p{L}+"), F.lit(0))).alias("word")) \
        .groupBy("lang", "word").agg(F.count("*").alias("n"))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple[str, int, str]] = Counter()
            for lang, word, n in zip(*(column.to_pylist() for column in batch.columns)):
                counts[lang, 0, word] = n
                marked = f" {word} "
                counts.update((lang, size, marked[at:at + size]) for size in range(1, LONGEST_GRAM + 1) for at in range(len(marked) - size + 1))
            langs, sizes, found = zip(*counts) if counts else ((), (), ())
            yield pa.record_batch({"lang": pa.array(langs, pa.string()), "size": pa.array(sizes, pa.int32()),
                                   "term": pa.array(found, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return words.mapInArrow(terms, "lang string, size int, term string, n long").groupBy("lang", "size", "term").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log frequencies of words and n-grams, each as differences from the mean over the languages.

    It travels as columns. Every worker builds its own index of the terms when it scores the first word.
    """

    def __init__(self, counted: pa.Table) -> None:
        self.key = uuid.uuid4().hex
        self.languages = sorted(counted["lang"].unique().to_pylist())
        place = pc.index_in(counted["lang"], pa.array(self.languages, pa.string())).to_numpy()
        sizes, counts = counted["size"].to_numpy(), counted["n"].to_numpy()
        self.terms, logs = [], []
        for size in range(LONGEST_GRAM + 1):
            own = np.flatnonzero(sizes == size)
            terms = counted["term"].take(pa.array(own)).combine_chunks().dictionary_encode()
            table = np.full((len(terms.dictionary), len(self.languages)), 0.5)
            np.add.at(table, (terms.indices.to_numpy(), place[own]), counts[own])
            log = np.log(table / table.sum(axis=0))
            logs.append((log - log.sum(axis=1, keepdims=True) / max(1, len(self.languages))) / max(1, size))
            self.terms.append(terms.dictionary)
        self.logs = np.concatenate(logs).astype(np.float32)

    @cached_property
    def words(self) -> dict[str, int]:
        """The row of every known word."""
        return {word: row for row, word in enumerate(self.terms[0].to_pylist())}

    @cached_property
    def grams(self) -> dict[str, int]:
        """The row of every known n-gram."""
        known = pa.concat_arrays(self.terms[1:]).to_pylist()
        return {gram: row for row, gram in enumerate(known, start=len(self.terms[0]))}

    def score_word(self, word: str) -> np.ndarray:
        """Evidence of one run of letters for each language."""
        known = self.words.get(word)
        if known is not None:
            return self.logs[known]
        marked, rows = f" {word} ", []
        for at in range(len(marked)):
            for end in range(min(at + LONGEST_GRAM, len(marked)), at, -1):
                row = self.grams.get(marked[at:end])
                if row is not None:
                    rows.append(row)
                    break
        return np.add.reduce(self.logs[rows], axis=0) / np.float32(len(word) ** 0.5)

    def score_token(self, token: str) -> np.ndarray:
        """Evidence for each language, then 1 if the token has a letter."""
        scores = np.zeros(len(self.languages) + 1, dtype=np.float32)
        for word in _LETTERS.findall(token.lower()):
            scores[:-1] += self.score_word(word)
            scores[-1] = 1
        return scores


_TOKENS = TokenRows()
_TOKENS.MOST_TOKENS = 250_000


def identify(docs: DataFrame, labelled: DataFrame, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the predicted language and its score (0 to 1) to documents, learning from ``labelled`` alone.

    Only ``text`` is read from ``docs``; all its columns are kept, except that columns with the new
    ``names`` are replaced. A text that is NULL, empty or without letters, or any text when nothing could be learned,
    is ``und`` with score 0. The score compares the best language with the others over the whole text.
    """
    model = LanguageModel(term_counts(labelled).toArrow())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c.lower() not in names]
    docs = docs.select(*[F.col(f"`{c}`") for c in columns])
    languages = np.array([*model.languages, UNDETERMINED], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), positions=True)
            model = shared.value
            rows, which = _TOKENS.of(model.key, words, model.score_token)
            table = np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), len(languages))
            sums = np.zeros((batch.num_rows, table.shape[1]))
            owner = np.repeat(np.arange(batch.num_rows), words.counts())
            for i in range(table.shape[1]):
                sums[:, i] = np.bincount(owner, weights=table[which, i], minlength=batch.num_rows)
            lettered = (sums[:, -1] > 0) & (len(languages) > 1)
            evidence = sums[:, :-1] / np.sqrt(np.maximum(sums[:, -1:], 1))
            best = evidence.argmax(axis=1) if len(languages) > 1 else np.zeros(batch.num_rows, dtype=int)
            odds = np.exp(evidence - evidence.max(axis=1, keepdims=True)) if len(languages) > 1 else np.ones((batch.num_rows, 1))
            yield pa.record_batch({c: batch.column(c) for c in columns} | {
                names[0]: pa.array(languages[np.where(lettered, best, len(languages) - 1)], pa.string()),
                names[1]: pa.array(np.where(lettered, 1 / odds.sum(axis=1), 0.0), pa.float64())})

    schema = StructType([*docs.schema.fields, StructField(names[0], StringType()), StructField(names[1], DoubleType())])
    return docs.mapInArrow(predict, schema)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents in which some language could be recognised, with all their columns."""
    language, score = free_names(docs, "_language", "_language_score")
    return identify(docs, training_rows(docs), (language, score)).where(F.col(language) != UNDETERMINED).drop(language, score)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return identify(docs.select("doc_id", "text"), training_rows(docs)).select(
        "doc_id", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1).alias("held_out"), "lang_pred", "score")
