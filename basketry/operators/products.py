"""Product tables, keyed by the exact description text (not the stock code).

Quantities, profit, feedback scores and return rates.  Scores that are a
ratio to the best product use the global maximum as a scalar subquery over
the aggregated table; Spark reuses the aggregate's shuffle for it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import line_sales
from basketry.operators.lines import (
    DEFAULT_MARGIN,
    _as_date,
    default_range,
    in_range,
    purchase_lines,
    return_lines,
)
from basketry.operators.ranking import top_n

def zero_money():
    return F.lit(0).cast("decimal(38,4)")


def _described(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("description").isNotNull())


def _margin(margin: Decimal | float | Column) -> Column:
    if isinstance(margin, Column):
        return margin
    return F.lit(Decimal(str(margin)))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _clipped_score(value: Column, best: Column, scale: float = 5.0) -> Column:
    """``value / best x 5`` clipped to [0, 5]; null when ``best`` is 0 or null."""
    raw = value.cast("double") / best.cast("double") * F.lit(scale)
    return F.when(best > 0, F.least(F.greatest(raw, F.lit(0.0)), F.lit(scale)))


# --- quantities --------------------------------------------------------------

def product_quantities(window: DataFrame) -> DataFrame:
    """Net units per description; returns subtract."""
    return _described(window).groupBy("description").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"))


def best_products(quantities: DataFrame, n: int = 5) -> DataFrame:
    return top_n(quantities, [F.col("quantity").desc(), F.col("description").asc()], n,
                 ["description", "quantity"])


def worst_products(quantities: DataFrame, n: int = 5) -> DataFrame:
    return top_n(quantities, [F.col("quantity").asc(), F.col("description").asc()], n,
                 ["description", "quantity"])


# --- profit ------------------------------------------------------------------

def product_profit(window: DataFrame, margin: Decimal | float | Column = DEFAULT_MARGIN) -> DataFrame:
    """Sales, units, estimated profit (``margin x sales``) and margin per description.

    ``margin`` may also be a column (a margin per line), which is what makes
    the margin ranking meaningful; with the flat default every margin is 0.3.
    """
    sales = line_sales()
    agg = _described(window).groupBy("description").agg(
        F.coalesce(F.sum(sales), zero_money()).alias("sales_exact"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum(sales * _margin(margin)), zero_money()).alias("profit_exact"),
    )
    return agg.select(
        "description",
        F.col("sales_exact").cast("double").alias("total_sales"),
        "total_quantity",
        F.col("profit_exact").cast("double").alias("total_profit"),
        _ratio(F.col("profit_exact"), F.col("sales_exact")).alias("profit_margin"),
    )


def significant_products(profit: DataFrame, min_quantity: int = 10) -> DataFrame:
    """Positive sales, more than ``min_quantity`` net units, 0 < margin < 1."""
    return profit.filter(
        (F.col("total_sales") > 0) & (F.col("total_quantity") > min_quantity)
        & (F.col("profit_margin") > 0) & (F.col("profit_margin") < 1))


def top_profit_margins(significant: DataFrame, n: int = 5) -> DataFrame:
    """Highest margin (rounded to 6 places), then highest profit, then description."""
    order = [F.round("profit_margin", 6).desc(), F.col("total_profit").desc(),
             F.col("description").asc()]
    return top_n(significant, order, n)


def profit_coverage(profit: DataFrame, min_quantity: int = 10) -> DataFrame:
    """Products in the profit table and how many pass the significance filter."""
    ok = ((F.col("total_sales") > 0) & (F.col("total_quantity") > min_quantity)
          & (F.col("profit_margin") > 0) & (F.col("profit_margin") < 1))
    return profit.agg(F.count(F.lit(1)).alias("product_count"),
                      F.count_if(F.coalesce(ok, F.lit(False))).alias("significant_count"))


# --- feedback ----------------------------------------------------------------

def satisfaction_scores(window: DataFrame, min_quantity: int = 0) -> DataFrame:
    """Purchased units per description as a 0-5 score relative to the best seller."""
    agg = _described(purchase_lines(window, min_quantity)).groupBy("description").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum(line_sales()), zero_money()).cast("double").alias("total_sales"),
    )
    best = agg.select(F.max("total_quantity")).scalar()
    return agg.withColumn("satisfaction_score", _clipped_score(F.col("total_quantity"), best))


def dissatisfaction_scores(window: DataFrame) -> DataFrame:
    """Returned units per description as a 0-5 score relative to the most returned."""
    agg = _described(return_lines(window)).groupBy("description").agg(
        F.sum("quantity").cast("bigint").alias("total_returns"),
        F.coalesce(F.sum(line_sales()), zero_money()).cast("double").alias("total_refunds"),
    )
    best = agg.select(F.max(F.abs("total_returns"))).scalar()
    return agg.withColumn("dissatisfaction_score",
                          _clipped_score(F.abs(F.col("total_returns")), best))


def _feedback_totals(window: DataFrame, min_quantity: int = 0) -> DataFrame:
    """Purchased and returned units per description from a single aggregate."""
    q = F.col("quantity")
    return _described(window).groupBy("description").agg(
        F.sum(F.when(q >= min_quantity, q)).alias("bought"),
        F.sum(F.when(q < 0, -q)).alias("returned"),
    )


def product_feedback(window: DataFrame, min_quantity: int = 0) -> DataFrame:
    """Satisfaction and dissatisfaction side by side; a missing side scores 0.

    Equivalent to a full outer join of the two score tables, computed as one
    conditional aggregate: each product appears if it has any purchase line
    or any return line, with one shuffle instead of three.
    """
    totals = _feedback_totals(window, min_quantity).filter(
        F.col("bought").isNotNull() | F.col("returned").isNotNull())
    best_bought = totals.select(F.max("bought")).scalar()
    best_returned = totals.select(F.max("returned")).scalar()
    return totals.select(
        "description",
        F.coalesce(_clipped_score(F.col("bought"), best_bought), F.lit(0.0)).alias("satisfaction_score"),
        F.coalesce(_clipped_score(F.col("returned"), best_returned), F.lit(0.0)).alias("dissatisfaction_score"),
    )


def most_dissatisfying_products(feedback: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("dissatisfaction_score").desc(), F.col("description").asc()]
    return top_n(feedback, order, n, ["description", "satisfaction_score", "dissatisfaction_score"])


# --- returns -----------------------------------------------------------------

def product_return_rates(lines: DataFrame) -> DataFrame:
    """Share of each description's lines that are returns (negative quantity).

    Meant for the whole table, whatever the time of the line.
    """
    return _described(lines).groupBy("description").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("quantity") < 0).alias("return_count"),
    ).withColumn("return_rate", _ratio(F.col("return_count"), F.col("line_count")))


def _is_significant_return(min_lines: int) -> Column:
    return ((F.col("line_count") > min_lines) & (F.col("return_rate") > 0)
            & (F.col("return_rate") < 1))


def significant_returns(rates: DataFrame, min_lines: int = 10) -> DataFrame:
    """More than ``min_lines`` lines and a return rate strictly between 0 and 1."""
    return rates.filter(_is_significant_return(min_lines))


def top_return_rates(significant: DataFrame, n: int = 5) -> DataFrame:
    return top_n(significant, [F.col("return_rate").desc(), F.col("description").asc()], n)


def return_coverage(rates: DataFrame, min_lines: int = 10) -> DataFrame:
    return rates.agg(F.count(F.lit(1)).alias("product_count"),
                     F.count_if(_is_significant_return(min_lines)).alias("significant_count"))


# --- all in one --------------------------------------------------------------

def product_scorecard(lines: DataFrame, start=None, end=None,
                      margin: Decimal | float | Column = DEFAULT_MARGIN,
                      min_quantity: int = 0) -> DataFrame:
    """Units, profit, return rate and feedback per description in one table.

    Window figures and whole-table return rates come from a *single*
    aggregate over all lines: each line carries an in-window flag, and the
    windowed sums are conditional.  One scan and one shuffle replace the five
    aggregates and four joins of assembling the separate tables.
    """
    d0, d1 = default_range(lines)
    lo = _as_date(start) if start is not None else d0
    hi = _as_date(end) if end is not None else d1
    ts, q = F.col("invoice_ts"), F.col("quantity")
    inside = F.coalesce(in_range(ts, lo, hi, pushable=False), F.lit(False))
    sales = line_sales()
    agg = _described(lines).groupBy("description").agg(
        F.count_if(inside).alias("window_lines"),
        F.sum(F.when(inside, q)).cast("bigint").alias("net_quantity"),
        F.coalesce(F.sum(F.when(inside, sales)), zero_money()).alias("sales_exact"),
        F.coalesce(F.sum(F.when(inside, sales * _margin(margin))), zero_money()).alias("profit_exact"),
        F.sum(F.when(inside & (q >= min_quantity), q)).alias("bought"),
        F.sum(F.when(inside & (q < 0), -q)).alias("returned"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(q < 0).alias("return_count"),
    ).filter(F.col("window_lines") > 0)
    best_bought = agg.select(F.max("bought")).scalar()
    best_returned = agg.select(F.max("returned")).scalar()
    return agg.select(
        "description",
        "net_quantity",
        F.col("sales_exact").cast("double").alias("total_sales"),
        F.col("profit_exact").cast("double").alias("total_profit"),
        _ratio(F.col("profit_exact"), F.col("sales_exact")).alias("profit_margin"),
        "line_count",
        "return_count",
        _ratio(F.col("return_count"), F.col("line_count")).alias("return_rate"),
        F.coalesce(_clipped_score(F.col("bought"), best_bought), F.lit(0.0)).alias("satisfaction_score"),
        F.coalesce(_clipped_score(F.col("returned"), best_returned), F.lit(0.0)).alias("dissatisfaction_score"),
    )
