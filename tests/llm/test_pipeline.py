"""The corpus pipeline's steps on small tables with odd rows."""

import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def docs(spark, sf01):
    """A corpus with repeated rows, nulls and an empty text."""
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "s", 0), (-2, "null", None, None, None)], table.schema)
    return table.unionByName(table.where("doc_id < 20")).unionByName(odd)


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES[:-1])
def test_steps_keep_the_columns(spark, sf01, docs, name, step):
    kept = step(spark, docs, sf01)
    assert kept.columns == docs.columns
    assert 0 < kept.count() <= docs.count()
    assert step(spark, docs.limit(0), sf01).count() == 0


def test_one_of_each_group_stays(spark, sf01, docs):
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf01)
    assert kept.groupBy("doc_id").count().where("count > 1 and doc_id is not null").count() == 0
    assert corpus_pipeline.drop_near_copies(spark, kept, sf01).count() == kept.count()


def test_no_benchmark_passage_stays(spark, sf01, docs):
    from postlens.llm.decontaminate import find_benchmark

    kept = corpus_pipeline.remove_benchmark_passages(spark, docs, sf01)
    assert find_benchmark(kept, spark.read.parquet(f"{sf01}/benchmark.parquet")).where("found.n_hit > 0").count() == 0


def test_whole_run(spark, sf01):
    out = corpus_pipeline.run(spark, sf01)
    assert 0 < out.count() == out.select("doc_id").distinct().count()
