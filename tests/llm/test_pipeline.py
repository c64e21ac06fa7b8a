from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import SCHEMA, documents

CLASHING = ["_id", "_hash", "_copies", "_copy", "_digest", "_language", "_LANGUAGE_score", "_part"]


def test_odd_documents_go_through_every_stage(spark, tmp_path):
    docs = documents(spark).select("*", *[F.lit(name).alias(name) for name in CLASHING])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stays = [{0, 1, 2, 3, 4, 8, 9, 10, 12, 13, 14}, {0, 2, 3, 4, 8, 9, 10, 12, 13, 14}, {0, 8, 10, 12, 13, 14}]
    for (name, stage), want in zip(corpus_pipeline.STAGES, stays):
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        assert {r["doc_id"] for r in left.select("doc_id").collect()} == want, name
        left.write.parquet(str(tmp_path / name))
        left = spark.read.parquet(str(tmp_path / name))
    mixed = corpus_pipeline.mix(spark, left, str(tmp_path))
    assert mixed.columns == docs.columns and all(r[name] == name for r in mixed.collect() for name in CLASHING)
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in mixed.collect()} <= stays[-1]


def test_no_documents_make_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
