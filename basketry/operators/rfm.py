"""Recency, frequency and monetary value per customer, and what is built on it.

* recency   - whole 24-hour periods from the customer's latest line to the
              *anchor*, the latest time among all lines of the window (null
              customers included), not today and not the end date;
* frequency - distinct invoice numbers, refund invoices included;
* monetary  - net sales, sum of quantity x unit price, returns subtract.

The per-customer aggregate is planned by Spark as a partial aggregate keyed
by (customer, invoice) before the shuffle, so a wholesale account holding a
large share of all lines only contributes one pre-aggregated row per invoice
and map task.  Null customers are dropped before the shuffle; they would
otherwise form one hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import (
    elapsed_days,
    line_sales,
    round_decimal_text,
    round_half_even,
    short_id,
)
from basketry.operators.kmeans import global_positions
from basketry.operators.ranking import top_n
from basketry.session import reliable_checkpoint

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]


def _customer_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    return (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.max("invoice_ts").alias("last_ts"),
            F.count_distinct("invoice_no").alias("frequency"),
            F.coalesce(F.sum(line_sales()), F.lit(0).cast("decimal(38,4)")).alias("monetary"),
        )
    )


def rfm_exact(window: DataFrame) -> DataFrame:
    """RFM with ``last_ts`` kept and monetary as an exact DECIMAL(38,4)."""
    anchor = window.select(F.max("invoice_ts")).scalar()
    return _customer_totals(window, ["customer_id"]).select(
        "customer_id",
        "last_ts",
        elapsed_days(anchor, F.col("last_ts")).alias("recency"),
        "frequency",
        "monetary",
    )


def rfm(window: DataFrame) -> DataFrame:
    """One row per non-null customer: customer_id, recency, frequency, monetary (double)."""
    exact = rfm_exact(window)
    return exact.select("customer_id", "recency", "frequency",
                        F.col("monetary").cast("double").alias("monetary"))


def rfm_means(exact: DataFrame) -> DataFrame:
    """Unrounded means of recency, frequency and monetary over all RFM customers.

    Monetary is averaged from the exact decimal total, so the mean does not
    depend on how rows are spread over partitions.
    """
    n = F.count(F.lit(1))
    return exact.agg(
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        (F.sum("monetary").cast("double") / F.nullif(n, F.lit(0))).alias("avg_monetary"),
    )


def rfm_summary(exact: DataFrame) -> DataFrame:
    """Means as the dashboard shows them: recency to 1 place, the others to 2.

    Recency and frequency round the binary value half to even; monetary rounds
    its shortest decimal text half to even, as currency display does.
    """
    return rfm_means(exact).select(
        round_half_even("avg_recency", 1).alias("avg_recency"),
        round_half_even("avg_frequency", 2).alias("avg_frequency"),
        round_decimal_text("avg_monetary", 2).alias("avg_monetary"),
    )


def short_customer_ids(rfm_rows: DataFrame, width: int = 8) -> DataFrame:
    """The eight-character chart label of every customer (labels need not be unique)."""
    return rfm_rows.select("customer_id", short_id("customer_id", width).alias("short_customer_id"))


_BOARD_COLUMNS = ["customer_id", "short_customer_id", "recency", "frequency", "monetary"]


def _board(rfm_rows: DataFrame, order: list, n: int) -> DataFrame:
    labelled = rfm_rows.withColumn("short_customer_id", short_id("customer_id"))
    return top_n(labelled, order, n, _BOARD_COLUMNS)


def best_by_recency(rfm_rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers who bought most recently (lowest recency)."""
    return _board(rfm_rows, [F.col("recency").asc(), F.col("customer_id").asc()], n)


def best_by_frequency(rfm_rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the most distinct invoices."""
    return _board(rfm_rows, [F.col("frequency").desc(), F.col("customer_id").asc()], n)


def best_by_monetary(rfm_rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-spending customers with their RFM values."""
    return _board(rfm_rows, [F.col("monetary").desc(), F.col("customer_id").asc()], n)


def rfm_leaderboards(rfm_rows: DataFrame, n: int = 5) -> DataFrame:
    """The three boards stacked: ``board`` is recency, frequency or monetary."""
    boards = [
        best_by_recency(rfm_rows, n).withColumn("board", F.lit("recency")),
        best_by_frequency(rfm_rows, n).withColumn("board", F.lit("frequency")),
        best_by_monetary(rfm_rows, n).withColumn("board", F.lit("monetary")),
    ]
    out = boards[0].unionByName(boards[1]).unionByName(boards[2])
    return out.select("board", "rank", *_BOARD_COLUMNS)


def min_max_scale(df: DataFrame, cols: list[str] | None = None, suffix: str = "_scaled") -> DataFrame:
    """Add ``<col>_scaled = (x - min) / (max - min)``; a constant column scales to 0.

    Minimum and maximum are one global aggregate, evaluated once as merged
    scalar subqueries; the rows themselves are only projected.
    """
    cols = cols or ["recency", "frequency", "monetary"]
    out = df
    scaled = []
    for c in cols:
        lo = df.select(F.min(F.col(c).cast("double"))).scalar()
        hi = df.select(F.max(F.col(c).cast("double"))).scalar()
        value = F.when(hi > lo, (F.col(c).cast("double") - lo) / (hi - lo)).otherwise(F.lit(0.0))
        scaled.append(value.alias(c + suffix))
    return out.select(*df.columns, *scaled)


def rfm_scores(exact: DataFrame) -> DataFrame:
    """Every customer's 1-5 score per measure (5 is best) and the three digits as ``rfm_code``.

    A score is ``1 + floor(5 w / n)`` for ``w`` strictly worse customers among ``n``, so equal
    values score alike.  That is one more than the number of fifth boundaries, in order from
    the worst value, that are strictly worse; only those four values per measure are collected.
    """
    customers = reliable_checkpoint(exact.select(*RFM_COLUMNS))
    n = customers.count()
    boundaries = [(fifth * n + 4) // 5 - 1 for fifth in range(1, 5)]
    scores = []
    for measure, worst_is_high in [("recency", True), ("frequency", False), ("monetary", False)]:
        column = F.col(measure)
        ranked = global_positions(customers.select(measure, "customer_id"),
                                  [column.desc() if worst_is_high else column.asc(), F.col("customer_id")])
        at = {r["position"]: r[measure] for r in ranked.filter(F.col("position").isin(boundaries)).collect()}
        score = F.lit(1)
        for edge in (at[b] for b in boundaries if b in at):
            score += (column < F.lit(edge) if worst_is_high else column > F.lit(edge)).cast("int")
        scores.append(score.alias(f"{measure[0]}_score"))
    return customers.select("customer_id", "recency", "frequency", "monetary", *scores).select(
        "customer_id", "recency", "frequency", F.col("monetary").cast("double").alias("monetary"),
        "r_score", "f_score", "m_score", F.concat("r_score", "f_score", "m_score").alias("rfm_code"))


def valid_report_windows(windows: DataFrame) -> DataFrame:
    """Saved requests with both dates set and start on or before end."""
    return windows.filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    )


def lines_by_window(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Each line once per valid saved window that holds it (``window_id`` added).

    The range condition is turned into an equi-join on the line's calendar
    day: every window is expanded into its days, which is small (windows x
    days), and joined on ``day``; the exact midnight cut on the end day is a
    residual filter.  That keeps the join a hash join however many windows
    there are, instead of a nested loop over lines x windows.
    """
    days = valid_report_windows(windows).select(
        "window_id", "end_date",
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
    )
    dated = lines.filter(F.col("invoice_ts").isNotNull()).withColumn(
        "day", F.col("invoice_ts").cast("date"))
    joined = dated.join(days, "day")
    return joined.filter(F.col("invoice_ts") <= F.col("end_date").cast("timestamp_ntz")).drop(
        "day", "end_date")


def rfm_by_window(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """RFM separately for every valid saved request, in one job.

    The anchor of each window is its own latest line; windows that are
    invalid or hold no lines give no rows.
    """
    per_window = lines_by_window(lines, windows)
    anchors = per_window.groupBy("window_id").agg(F.max("invoice_ts").alias("anchor"))
    totals = _customer_totals(per_window, ["window_id", "customer_id"])
    return totals.join(anchors, "window_id").select(
        "window_id",
        "customer_id",
        elapsed_days("anchor", "last_ts").alias("recency"),
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
    )
