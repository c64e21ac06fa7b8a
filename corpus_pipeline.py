"""From raw documents to packed training sequences: the stages of the text pipeline, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.llm.exact_dedup import without_exact_copies
from tidelake.llm.language_id import in_known_language
from tidelake.llm.mixing import mixed
from tidelake.llm.near_dedup import without_near_copies
from tidelake.llm.packing import pack_documents
from tidelake.llm.storage import stored
from tidelake.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null texts and texts without letters."""
    return in_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ in white space at most."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each reads what the one before it wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
