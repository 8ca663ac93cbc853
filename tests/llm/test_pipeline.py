import os

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_each_stage_keeps_whole_rows_of_what_it_was_given(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = docs
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, given, folder).checkpoint()
        assert kept.columns == docs.columns and kept.exceptAll(given).count() == 0
        assert 0.5 * given.count() < kept.count() <= given.count(), name
        given = kept
    packed = pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in given.select("doc_id").collect()}


def test_empty_tables_give_an_empty_result(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0
