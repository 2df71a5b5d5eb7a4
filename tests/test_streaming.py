"""Stream aggregates: stop and restart mid-way, compare with the batch operators."""

import os
import shutil

from pyspark.sql import functions as F

from basketry.operators import products as P
from basketry.operators.rfm import rfm
from basketry.plans import tables as T
from basketry.sources import read_raw_invoice_lines, type_invoice_lines
from basketry.streaming import running as RUN
from basketry.streaming.keyed_table import KeyedTable


def split_into_files(spark, folder, target, parts=6):
    """Copy the lines into ``parts`` files, in file order, to stream one by one."""
    raw = read_raw_invoice_lines(spark, T.table_path(folder, "invoice_lines"))
    numbered = raw.withColumn("_part", F.floor(F.monotonically_increasing_id() % parts))
    for p in range(parts):
        (numbered.filter(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(os.path.join(target, f"batch={p}")))
    return raw


def test_restart_neither_loses_nor_double_counts(spark, small_folder, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    raw = split_into_files(spark, small_folder, os.path.join(scratch, "staged"))
    staged = sorted(os.listdir(os.path.join(scratch, "staged")))
    table = KeyedTable(spark, os.path.join(scratch, "table"), ["customer_id"])
    ckpt = os.path.join(scratch, "ckpt")

    def run_once():
        stream = RUN.invoice_line_stream(spark, landing + "/*/*.parquet", max_files_per_trigger=1)
        RUN.run_into_table(RUN.customer_totals(stream), table, ckpt).awaitTermination()

    # First half arrives, the query runs and stops; the rest arrives, a new query resumes.
    for name in staged[:3]:
        shutil.copytree(os.path.join(scratch, "staged", name), os.path.join(landing, name))
    run_once()
    for name in staged[3:]:
        shutil.copytree(os.path.join(scratch, "staged", name), os.path.join(landing, name))
    run_once()
    run_once()

    got = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in RUN.rfm_view(table.read()).collect()}
    timed = type_invoice_lines(raw).filter(F.col("invoice_ts").isNotNull())
    want = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in rfm(timed).collect()}
    assert got == want


def test_product_return_rates_stream_equals_batch(spark, small_folder, scratch):
    raw = split_into_files(spark, small_folder, os.path.join(scratch, "landing"), parts=3)
    table = KeyedTable(spark, os.path.join(scratch, "table"), ["description"])
    stream = RUN.invoice_line_stream(spark, os.path.join(scratch, "landing") + "/*/*.parquet",
                                     max_files_per_trigger=1)
    RUN.run_into_table(RUN.product_return_rates(stream), table, os.path.join(scratch, "ck")).awaitTermination()
    got = sorted(table.read().select("description", "line_count", "return_count", "return_rate").collect())
    want = sorted(P.product_return_rates(type_invoice_lines(raw)).collect())
    assert got == want


def test_upsert_replay_is_idempotent(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "t"), ["k"])
    table.upsert(spark.createDataFrame([(1, 10), (2, 20), (None, 5)], "k int, v int"), 0)
    batch = spark.createDataFrame([(2, 21), (3, 30), (None, 6)], "k int, v int")
    table.upsert(batch, 1)
    table.upsert(batch, 1)
    assert sorted(table.read().collect(), key=repr) == sorted(
        [(1, 10), (2, 21), (3, 30), (None, 6)], key=repr)
    assert table.read(0).count() == 3


def test_merge_reports_inserts_and_updates(spark, scratch):
    table = KeyedTable(spark, os.path.join(scratch, "m"), ["id"])
    first = spark.createDataFrame([(1, "a"), (2, None)], "id int, p string")
    assert table.merge(first, 1, ["p"]) == {"inserted": 2, "updated": 0}
    second = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, p string")
    assert table.merge(second, 2, ["p"]) == {"inserted": 1, "updated": 1}
    assert sorted(table.read().collect(), key=repr) == sorted([(1, "a"), (2, "b"), (3, None)], key=repr)
