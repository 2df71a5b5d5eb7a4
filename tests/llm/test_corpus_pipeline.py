"""The stages of the corpus pipeline one by one, and all of them over a folder of odd tables."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm.mixing import word_count

COLUMNS = "doc_id long, text string, source string, label string"


def made_up_text(seed, n_words=60):
    """Words invented for the test."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n_words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Copies, a leaked benchmark passage, repeated and missing ids, and null and empty texts."""
    at = tmp_path_factory.mktemp("corpus")
    leaked = made_up_text("benchmark", 30)
    rows = [(i, made_up_text(i), f"s{i % 3}", "x") for i in range(60)]
    rows += [(100, made_up_text(7), "s1", "copy"), (8, made_up_text(9), None, "repeated id, copy of 9"),
             (101, made_up_text("a") + " " + leaked, "s1", "leaked"), (None, made_up_text("b"), "s2", "no id"),
             (102, None, "s0", None), (103, "", "s0", None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame([("q1", leaked), ("q2", None)], "item_id string, text string").write.parquet(f"{at}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{at}/labels.parquet")
    return str(at)


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_one_text_of_each_group_stays(spark, docs, folder):
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [row.text for row in kept.collect()]
    assert {text for text in texts if text} == {row.text for row in docs.collect() if row.text}
    assert len([text for text in texts if text]) == len({text for text in texts if text})
    assert len([text for text in texts if not text]) == 1


def test_only_the_leaked_passage_goes(spark, docs, folder):
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert docs.exceptAll(kept).select("doc_id").collect() == [(101,)]


def test_mixture_repeats_whole_documents(spark, docs, folder):
    kept = corpus_pipeline.mix_sources(spark, docs, folder)
    assert kept.columns == docs.columns and kept.exceptAll(docs.unionAll(docs)).count() == 0
    words = lambda rows: sum(row[0] for row in rows.select(word_count(rows["text"])).collect())
    assert abs(words(kept) - 1.5 * words(docs)) <= 0.02 * words(docs)


def test_python_gets_texts_in_small_batches(spark, docs, folder):
    """The default would hand over these 30 MB at once."""
    corpus_pipeline.drop_contaminated(spark, docs, folder)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = [row.size for row in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) <= corpus_pipeline.BATCH_BYTES + 100_000


def test_all_stages_run_over_odd_tables(spark, folder):
    found = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    ids = [row.doc_id for row in found]
    assert 101 not in ids and 100 not in ids and len(ids) > 60
    assert [row.start for row in found] == [sum(row.n_tokens for row in found[:i]) for i in range(len(found))]


def test_all_stages_run_over_empty_tables(spark, folder, tmp_path):
    for table in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
