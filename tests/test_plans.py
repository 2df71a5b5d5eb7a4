"""Physical plan checks: no Python row UDFs, pushed-down bounds, partial top-n."""

from pyspark.sql import functions as F

from basketry.operators import lines as L
from basketry.plans import jobs, reports, tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_descriptive_reports_stay_in_the_jvm(spark, small_folder):
    for name in ["rfm", "product_scorecard", "country_scorecard", "dashboard_overview",
                 "order_count_histogram", "active_days_density", "invoice_line_quality"]:
        plan = plan_of(getattr(reports, name)(spark, small_folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_top_n_has_no_global_sort(spark, small_folder):
    df = reports.best_by_monetary(spark, small_folder)
    df.collect()
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan


def test_date_bounds_reach_the_typed_scan(spark, small_folder, scratch):
    jobs.load_invoice_lines(spark, small_folder, scratch)
    typed = jobs.read_typed_lines(spark, scratch)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = L.filter_dates(typed, "2024-01-01", "2024-03-31")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(invoice_ts" in plan and "LessThanOrEqual(invoice_ts" in plan


def test_per_customer_aggregate_pre_aggregates_before_the_shuffle(spark, small_folder):
    plan = plan_of(reports.rfm(spark, small_folder))
    assert "partial_max" in plan or "partial_count" in plan


def test_a_date_range_reads_only_its_months(spark, small_folder, scratch):
    jobs.load_invoice_lines(spark, small_folder, scratch)
    lines = L.filter_dates(jobs.read_typed_lines(spark, scratch), "2024-02-01", "2024-02-20")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters"):].split("]")[0]
    assert "month" in filters


def test_a_month_too_large_for_one_task_goes_to_several(spark, small_folder, scratch):
    lines = tables.invoice_lines(spark, small_folder).repartition(8).withColumn("invoice_ts", F.lit("2024-02-03").cast("timestamp_ntz"))
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert jobs.publish_lines(spark, lines, scratch)["rows"] == lines.count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(jobs.read_typed_lines(spark, scratch).inputFiles()) > 1


def test_jobs_read_the_lines_that_were_published(spark, small_folder, scratch):
    jobs.load_invoice_lines(spark, small_folder, scratch)
    published = jobs.rfm_leaderboards(spark, "/no/such/folder", scratch)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, reports.rfm_leaderboards(spark, small_folder).collect()))
    overview = jobs.dashboard(spark, "/no/such/folder", scratch)
    assert overview.collect() == reports.dashboard_overview(spark, small_folder).collect()
