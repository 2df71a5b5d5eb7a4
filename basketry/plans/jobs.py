"""Batch jobs: run a group of operators and write their tables.

Every job takes the input folder and an output folder and publishes each of
its tables as a new version of a
:class:`~basketry.streaming.keyed_table.KeyedTable` under the output folder:
a reader never sees half of a run, and nothing a previous run wrote is
overwritten or deleted.  ``read_table`` returns a table's latest version.  The churn and
recommendation jobs write plain Parquet, to a new output folder for each run.

``load`` and ``load-csv`` type the lines once, and so does ``dashboard`` where neither ran.  The
other jobs but ``quality`` read the lines published in their output folder, if there are any:
when there is a new export, load it again first.

Command line::

    python -m basketry.plans.jobs load      <input folder> <output folder>
    python -m basketry.plans.jobs load-csv  <CSV file or folder> <output folder> [time layout]
    python -m basketry.plans.jobs quality   <input folder> <output folder>
    python -m basketry.plans.jobs dashboard <input folder> <output folder> [start end] [whole-end-day]
    python -m basketry.plans.jobs rfm       <input folder> <output folder>
    python -m basketry.plans.jobs segments  <input folder> <output folder> [k]
    python -m basketry.plans.jobs churn     <input folder> <output folder>
    python -m basketry.plans.jobs recommend <input folder> <output folder>
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import churn as CH
from basketry.operators import customers as C
from basketry.operators import distributions as D
from basketry.operators import geography as G
from basketry.operators import lines as L
from basketry.operators import overview as O
from basketry.operators import products as P
from basketry.operators import rfm as R
from basketry.operators import segments as S
from basketry.operators.quality import invoice_line_quality as count_failures
from basketry.operators.recommendations import recommended_products
from basketry.plans import tables as T
from basketry.session import reliable_checkpoint
from basketry.sources import read_invoice_csv, read_raw_invoice_lines, type_invoice_lines
from basketry.streaming.keyed_table import KeyedTable


#: Upper bound on rows per written file (about 100-200 MB of invoice lines).
MAX_RECORDS_PER_FILE = 2_000_000


def _run_version() -> int:
    """A version number that grows with wall-clock time (milliseconds)."""
    return int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)


def publish_lines(spark: SparkSession, typed: DataFrame, out: str) -> dict[str, int]:
    """Publish typed lines as ``<out>/invoice_lines_typed``.

    The typed table is partitioned by month of the parsed time (null times
    in their own partition), so date-range jobs read only the months they
    need and their bounds reach the scan as pushed filters.  Returns the row
    count and the number of rows whose time could not be parsed.
    """
    with_month = typed.withColumn("month", F.trunc(F.col("invoice_ts").cast("date"), "month"))
    # Rebalanced rather than repartitioned: every task gets lines of few months,
    # so file counts stay proportional to tasks, and a month too large for one
    # task goes to several, however few shuffle partitions are set.
    table = KeyedTable(spark, f"{out}/invoice_lines_typed")
    version = _run_version()
    table.replace(with_month.hint("rebalance", F.col("month")), version, partition_by=["month"],
                  options={"maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)})
    written = table.read(version)
    stats = written.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col("invoice_ts").isNull()).alias("null_times")).collect()[0]
    return {"rows": int(stats["rows"]), "null_times": int(stats["null_times"])}


def load_invoice_lines(spark: SparkSession, folder: str, out: str) -> dict[str, int]:
    """Type the raw Parquet export and publish it; see :func:`publish_lines`."""
    raw = read_raw_invoice_lines(spark, T.table_path(folder, "invoice_lines"))
    return publish_lines(spark, type_invoice_lines(raw), out)


def load_invoice_csv(spark: SparkSession, path: str, out: str, time_layout: str | None = None) -> dict[str, int]:
    """Type a CSV export, whose times follow ``time_layout``, and publish it; see :func:`publish_lines`."""
    return publish_lines(spark, read_invoice_csv(spark, path, time_layout), out)


def read_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Latest published version of table ``name`` under ``out``."""
    df = KeyedTable(spark, f"{out}/{name}").read()
    if df is None:
        raise FileNotFoundError(f"no published version of {name} under {out}")
    return df


def _publish(spark: SparkSession, out: str, name: str, df: DataFrame, version: int) -> None:
    KeyedTable(spark, f"{out}/{name}").replace(df, version)


def invoice_line_quality(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Publish the data checks of the raw export as ``<out>/invoice_line_quality``."""
    raw = read_raw_invoice_lines(spark, T.table_path(folder, "invoice_lines"))
    _publish(spark, out, "invoice_line_quality", count_failures(raw), _run_version())
    return read_table(spark, out, "invoice_line_quality")


def read_typed_lines(spark: SparkSession, out: str) -> DataFrame:
    """The typed lines a previous :func:`load_invoice_lines` published.

    The ``month`` column stays, so that a date range reads only its months.
    """
    return read_table(spark, out, "invoice_lines_typed")


def _lines(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The lines published under ``out``, or the raw export of ``folder`` where none were."""
    published = KeyedTable(spark, f"{out}/invoice_lines_typed").read()
    return T.invoice_lines(spark, folder) if published is None else published


def dashboard(spark: SparkSession, folder: str, out: str, start=None, end=None,
              whole_end_day: bool = False) -> DataFrame:
    """The descriptive dashboard for a date range (default: the data's full range).

    Writes the table behind every chart under ``out`` and returns the
    one-row headline table.  The per-key aggregates that feed two charts each
    (customers, products, countries) are persisted while the job runs; the
    lines themselves are not, since re-reading the pruned columns costs less
    than materialising every line.
    """
    # Parse once: unless the typed lines are published already, publish them, then every chart
    # reads the columnar table with its own column pruning and pushed date bounds.
    if KeyedTable(spark, f"{out}/invoice_lines_typed").read() is None:
        load_invoice_lines(spark, folder, out)
    lines = read_typed_lines(spark, out)
    if start is None or end is None:
        bounds = L.date_bounds(lines).collect()[0]
        start = start if start is not None else bounds["default_start"]
        end = end if end is not None else bounds["default_end"]
    if start is None or end is None:
        window = lines.filter(F.lit(False))
    else:
        window = L.filter_dates(lines, start, end, whole_end_day)
    orders = C.orders_per_customer(window).persist()
    quantities = P.product_quantities(window).persist()
    countries = G.country_line_counts(window).persist()
    rates = P.product_return_rates(lines).persist()
    shared = [orders, quantities, countries, rates]
    try:
        charts = {
            "order_count_histogram": D.histogram(orders, "order_count", 30),
            "top_customers": C.top_customers(orders),
            "bottom_customers": C.bottom_customers(orders),
            "best_products": P.best_products(quantities),
            "worst_products": P.worst_products(quantities),
            "top_countries": G.top_countries(countries),
            "bottom_countries": G.bottom_countries(countries),
            "monthly_refunds": O.monthly_refunds(window),
            "product_return_rates": rates,
            "top_return_rates": P.top_return_rates(P.significant_returns(rates)),
            "top_profit_margins": P.top_profit_margins(P.significant_products(P.product_profit(window))),
            "most_dissatisfying_products": P.most_dissatisfying_products(P.product_feedback(window)),
            "rfm_leaderboards": R.rfm_leaderboards(R.rfm(window)),
            "active_days_histogram": D.histogram(C.customer_activity(window), "active_days", 30),
        }
        version = _run_version()
        for name, df in charts.items():
            _publish(spark, out, name, df, version)
        _publish(spark, out, "dashboard_overview", O.dashboard_overview(lines, window), version)
    finally:
        for df in shared:
            df.unpersist()
    return read_table(spark, out, "dashboard_overview")


def rfm_leaderboards(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Publish the full RFM table (replacing the previous run's) and the three boards."""
    rfm_rows = R.rfm(L.window_lines(_lines(spark, folder, out)))
    table = KeyedTable(spark, f"{out}/rfm", ["customer_id"])
    version = _run_version()
    table.replace(rfm_rows, version)
    _publish(spark, out, "rfm_leaderboards", R.rfm_leaderboards(table.read(version)), version)
    return read_table(spark, out, "rfm_leaderboards")


def customer_segmentation(spark: SparkSession, folder: str, out: str, k: int = 5,
                          method: str = "quantile") -> dict[str, int]:
    """Choose-k diagnostics, k-means segments with personas, merged into a segments table.

    Writes ``k_selection`` (inertia and silhouette from the same fit per k),
    ``segment_summary``, ``segment_sizes`` and ``segment_metrics_long``, and
    merges labelled customers into ``segments`` keyed by customer_id
    (inserting new customers, updating changed ones).  Returns the merge
    counts.
    """
    # RFM is computed once and pinned; the sweep's k-cluster fit is the segmentation.
    rfm_rows = reliable_checkpoint(R.rfm(L.window_lines(_lines(spark, folder, out))))
    version = _run_version()
    sweep, segments = S.sweep_and_segments(rfm_rows, k, method=method)
    _publish(spark, out, "k_selection", sweep, version)
    summary = S.segment_summary(segments)
    _publish(spark, out, "segment_summary", summary, version)
    _publish(spark, out, "segment_sizes", S.segment_sizes(segments), version)
    _publish(spark, out, "segment_metrics_long", S.segment_metrics_long(summary), version)
    labels = S.label_segments(segments, T.segment_personas(spark, folder), k)
    labelled = segments.join(labels.drop("cluster"), "customer_id")
    table = KeyedTable(spark, f"{out}/segments", ["customer_id"])
    return table.merge(labelled, version,
                       ["recency", "frequency", "monetary", "cluster", "persona", "action"])


def _last_day(lines: DataFrame) -> dt.date:
    day = L.date_bounds(lines).first()["default_end"]
    if day is None:
        raise ValueError("no invoice line has a valid time")
    return day


def churn_risk(spark: SparkSession, folder: str, out: str, horizon: int = CH.HORIZON_DAYS) -> DataFrame:
    """Publish every customer's chance to stop buying, and how well such scores foretold the last days.

    ``<out>/churn_scores`` has current scores, as of the end of the window.  ``<out>/churn_test``,
    which is returned, has the scores of ``horizon`` days earlier next to what came true.
    """
    lines = _lines(spark, folder, out)
    end = _last_day(lines)
    summary = reliable_checkpoint(CH.invoice_summary(L.window_lines(lines)))
    CH.churn_scores(summary, end + dt.timedelta(1), horizon).write.parquet(f"{out}/churn_scores")
    cut = end - dt.timedelta(horizon)
    tested = CH.with_outcome(CH.churn_scores(summary, cut, horizon), summary, cut)
    tested.select("customer_id", "recency", "frequency", "monetary", "churned", "churn_score").write.parquet(f"{out}/churn_test")
    return spark.read.parquet(f"{out}/churn_test")


def product_recommendations(spark: SparkSession, folder: str, out: str, test_days: int = 90) -> DataFrame:
    """Publish five products for each customer to buy next, and how such advice fared in the last days.

    ``<out>/recommendations`` is learned from the whole window.  ``<out>/recommendation_test``,
    which is returned, is learned without the last ``test_days`` and tells what was bought in them.
    """
    lines = _lines(spark, folder, out)
    cut = F.lit(_last_day(lines) - dt.timedelta(test_days)).cast("timestamp_ntz")
    bought = reliable_checkpoint(
        L.purchase_lines(L.window_lines(lines)).where("customer_id is not null and description is not null")
        .groupBy("customer_id", "description").agg(F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts")))
    recommended_products(bought).write.parquet(f"{out}/recommendations")
    later = bought.where(F.col("last_ts") >= cut).select("customer_id", "description", F.lit(True).alias("bought"))
    tested = recommended_products(bought.where(F.col("first_ts") < cut)).join(later, ["customer_id", "description"], "left")
    tested.select("customer_id", "rank", "description", "score", F.col("bought").isNotNull().alias("bought_later")
                  ).write.parquet(f"{out}/recommendation_test")
    return spark.read.parquet(f"{out}/recommendation_test")


def main(argv: list[str]) -> None:
    from basketry.session import build_session

    job, folder, out, *rest = argv
    spark = build_session(app_name=f"basketry-{job}")
    if job == "load":
        print(load_invoice_lines(spark, folder, out))
    elif job == "load-csv":
        print(load_invoice_csv(spark, folder, out, *rest[:1]))
    elif job == "quality":
        invoice_line_quality(spark, folder, out).show(truncate=False)
    elif job == "dashboard":
        start, end = ([day for day in rest if day != "whole-end-day"] + [None, None])[:2]
        dashboard(spark, folder, out, start, end, "whole-end-day" in rest).show(truncate=False)
    elif job == "rfm":
        rfm_leaderboards(spark, folder, out).show(truncate=False)
    elif job == "segments":
        print(customer_segmentation(spark, folder, out, int(rest[0]) if rest else 5))
    elif job == "churn":
        churn_risk(spark, folder, out).show(truncate=False)
    elif job == "recommend":
        product_recommendations(spark, folder, out).show(truncate=False)
    else:
        raise SystemExit(f"unknown job {job!r}")


if __name__ == "__main__":
    main(sys.argv[1:])
