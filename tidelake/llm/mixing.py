"""Mix sources to target weights by repeating or leaving out whole documents.

A source that should give 1.3 times its words takes every document once and 30 % of its words again.
Which documents are repeated is settled by pivotal rounding, weighted by size: two documents with
fractional shares pass words to each other, in a random direction that keeps both expectations, until
one of them is taken whole or not at all. The other one goes on with the rest. Groups of documents do
this side by side; what each leaves over meets in the next level of a reduction tree, so a source
ends with at most one fractional document, however many tasks held it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.storage import free_names, stored
from tidelake.sources.tables import read_table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
GROUP = 64


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source should give: one row per source, NULL being a source of its own.

    Sources in code point order weigh 5, 2, 1, repeating. They share 1.5 times all words by weight; a
    source stops at twice its own words and the others share its excess. In order of their limits per
    weight, the common level rises while limits are met and falls afterwards, so it is the greatest
    level found.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = totals.withColumn("weight", F.get(weights, F.pmod(order - 1, F.lit(len(WEIGHTS))))) \
        .withColumn("limit", F.col("source_size") * F.lit(float(MOST_COPIES)))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    met = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * TOTAL_SHARE - met) / sharing
    return weighed.withColumn("level", level) \
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything))) \
        .select("source", "source_size", "n", "target")


def _settle(state: Column, item: Column) -> Column:
    """Pass words between the open document and the next one until one of them is settled."""
    held = state["open"]
    a, b, more, spare = held["words"], item["words"], held["size"] - held["words"], item["size"] - item["words"]
    gain, loss = F.least(more, b), F.least(a, spare)
    up = item["chance"] * (gain + loss) < loss
    first = F.when(up, more <= b).otherwise(a <= spare)

    def with_words(x: Column, words: Column) -> Column:
        return F.struct(x["size"].alias("size"), x["chance"].alias("chance"), x["doc_id"].alias("doc_id"),
                        x["text_hash"].alias("text_hash"), words.alias("words"))

    left = F.when(first, with_words(item, F.when(up, b - more).otherwise(a + b))) \
        .otherwise(with_words(held, F.when(up, a + b).otherwise(a - spare)))
    settled = F.when(first, with_words(held, F.when(up, held["size"]).otherwise(F.lit(0.0)))) \
        .otherwise(with_words(item, F.when(up, F.lit(0.0)).otherwise(item["size"])))
    return F.struct(left.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"))


def _level(items: DataFrame, groups: Column, seed: int) -> DataFrame:
    """One level of the tree: every group settles all its documents but one."""
    chance = F.pmod(F.xxhash64("item.doc_id", "item.text_hash", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    item = F.struct(F.col("item.size").alias("size"), chance.alias("chance"), F.col("item.doc_id").alias("doc_id"),
                    F.col("item.text_hash").alias("text_hash"), F.col("item.words").alias("words"))
    grouped = items.select("source", "n", item.alias("item")) \
        .withColumn("slot", F.pmod(F.xxhash64("item.doc_id", "item.text_hash", F.lit(~seed)), groups)) \
        .groupBy("source", "n", "slot").agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
    start = F.struct(F.get("items", F.lit(0)).alias("open"), F.slice("items", 1, 0).alias("settled"))
    rest = F.slice("items", F.lit(2), F.size("items"))
    return grouped.select("source", "n", F.aggregate(rest, start, _settle).alias("state"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Decide how often each document is taken.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. One row per input row:
    doc_id, text_hash, size (words of the text, 0 for NULL), source_size, target, copies (0 to 2) and
    taken (copies times size). Documents without words are taken once. The choice depends only on the
    rows and ``seed``, so reruns agree. Documents of one source are never gathered together; only the
    sums of the sources meet in one task.
    """
    words = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("text_hash")), "sizes")
    targets = stored(source_targets(sizes), "targets")
    most = targets.agg(F.max("n")).first()[0] or 0
    wanted = targets.withColumn("share", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)) \
        .withColumn("whole", F.floor("share"))
    share = wanted.select(F.col("source").alias("_source"), "n", "share", "whole")
    item = F.struct(F.col("size").cast("double").alias("size"), F.lit(0.0).alias("chance"), "doc_id", "text_hash",
                    (F.col("size") * (F.col("share") - F.col("whole"))).alias("words"))
    spread = F.broadcast(share) if targets.count() <= 100_000 else share
    items = sizes.where("size > 0").join(spread, F.col("source").eqNullSafe(F.col("_source"))) \
        .select("source", "n", item.alias("item"))
    settled, group_size = [], 1
    for level in range(max(1, math.ceil(math.log(max(most, 1), GROUP)))):
        group_size *= GROUP
        groups = F.ceil(F.col("n") / F.lit(group_size)).cast("long")
        state = stored(_level(items, groups, seed + level), "mix_level")
        settled.append(state.select("source", F.explode("state.settled").alias("item")))
        items = state.select("source", "n", F.col("state.open").alias("item"))
    rounded = items.select("source", F.struct(
        "item.size", "item.chance", "item.doc_id", "item.text_hash",
        F.when(F.col("item.words") * 2 >= F.col("item.size"), F.col("item.size")).otherwise(0.0).alias("words")).alias("item"))
    for part in settled:
        rounded = rounded.unionByName(part)
    extra = rounded.select("source", F.col("item.doc_id").alias("doc_id"), F.col("item.text_hash").alias("text_hash"),
                           F.col("item.size").cast("long").alias("size"), (F.col("item.words") > 0).cast("int").alias("extra"))
    empty = sizes.where("size = 0").select("source", "doc_id", "text_hash", "size", F.lit(None).cast("int").alias("extra"))
    by_source = wanted.select(F.col("source").alias("_source"), "source_size", "target", "whole")
    by_source = F.broadcast(by_source) if targets.count() <= 100_000 else by_source
    copies = F.coalesce(F.col("whole") + F.col("extra"), F.lit(1)).cast("int")
    return extra.unionByName(empty).join(by_source, F.col("source").eqNullSafe(F.col("_source"))) \
        .select("doc_id", "text_hash", "size", "source_size", "target", copies.alias("copies"),
                (copies * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix, with all their columns; a document taken twice has two rows.

    Documents without words stay, NULL texts included. Rows that repeat both doc_id and text are taken
    equally often: as often as the one among them that is taken most.
    """
    key, text_hash, copies, copy = free_names(docs, "_id", "_hash", "_copies", "_copy")
    chosen = mix_sources(docs).groupBy(F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash)) \
        .agg(F.max("copies").alias(copies)).where(F.col(copies) > 0)
    match = docs["doc_id"].eqNullSafe(chosen[key]) & (F.xxhash64(docs["text"]) == chosen[text_hash])
    return docs.join(chosen, match).withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_sources(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken")
