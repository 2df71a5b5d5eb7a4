"""Every report as a function of ``(spark, folder)``.

``folder`` holds one Parquet dataset per table (``invoice_lines.parquet``,
``gazetteer.parquet``, ...).  Each report reads the raw export, types it,
applies the dashboard's default date range where the report is windowed, and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import customers as C
from basketry.operators import distributions as D
from basketry.operators import geography as G
from basketry.operators import history as H
from basketry.operators import lines as L
from basketry.operators import overview as O
from basketry.operators import products as P
from basketry.operators import rfm as R
from basketry.operators import sales
from basketry.operators import segments as S
from basketry.plans import tables as T
from basketry.sources import TYPED_COLUMNS


def _window(spark: SparkSession, folder: str) -> DataFrame:
    return L.window_lines(T.invoice_lines(spark, folder))


def _rfm(spark: SparkSession, folder: str) -> DataFrame:
    return R.rfm(_window(spark, folder))


# --- lines -----------------------------------------------------------------

def _job_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one job run, inside the shared checkpoint folder."""
    import uuid

    from basketry.session import checkpoint_dir
    return f"{checkpoint_dir(spark)}/jobs/{name}-{uuid.uuid4().hex}"


def load_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed invoice lines (one per raw row) and return the published table."""
    import logging

    from basketry.plans import jobs
    out = _job_folder(spark, "invoice_lines")
    stats = jobs.load_invoice_lines(spark, folder, out)
    logging.getLogger("basketry").info("typed %d lines, %d without a parseable time",
                                       stats["rows"], stats["null_times"])
    return jobs.read_typed_lines(spark, out).select(*TYPED_COLUMNS)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest parsed time over all lines, and their dates (the default range)."""
    return L.date_bounds(T.invoice_lines(spark, folder))


def window_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines inside the default range (midnight cut on the last day)."""
    return _window(spark, folder)


def refund_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Window lines with a negative quantity or a capital-C invoice number."""
    return L.refund_lines(_window(spark, folder))


def return_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Window lines with a negative quantity."""
    return L.return_lines(_window(spark, folder))


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Window lines with quantity of at least 0 (the satisfaction input)."""
    return L.purchase_lines(_window(spark, folder))


def line_sales_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Window lines with their sales value and assumed cost at a 30% margin."""
    return L.line_sales_cost(_window(spark, folder))


# --- RFM -------------------------------------------------------------------

def rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per customer over the default window."""
    return _rfm(spark, folder)


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean recency, frequency and monetary, rounded as displayed."""
    return R.rfm_summary(R.rfm_exact(_window(spark, folder)))


def short_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-character chart label of every RFM customer."""
    return R.short_customer_ids(_rfm(spark, folder))


def best_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """The five customers who bought most recently."""
    return R.best_by_recency(_rfm(spark, folder))


def best_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """The five customers with the most invoices."""
    return R.best_by_frequency(_rfm(spark, folder))


def best_by_monetary(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-spending customers with their RFM values."""
    return R.best_by_monetary(_rfm(spark, folder))


def rfm_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full RFM table and the three five-customer boards; return the boards."""
    from basketry.plans import jobs
    return jobs.rfm_leaderboards(spark, folder, _job_folder(spark, "rfm_leaderboards"))


def min_max_scale(spark: SparkSession, folder: str) -> DataFrame:
    """RFM with every measure also scaled to [0, 1]."""
    return R.min_max_scale(_rfm(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from 1 to 5 on recency, frequency and monetary for every customer."""
    return R.rfm_scores(R.rfm_exact(_window(spark, folder)))


def rfm_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """RFM per valid saved report window, all windows in one job."""
    return R.rfm_by_window(T.invoice_lines(spark, folder), T.report_windows(spark, folder))


# --- quality ---------------------------------------------------------------

def invoice_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rows failing each of nine data checks on the raw export; return that table."""
    from basketry.plans import jobs
    return jobs.invoice_line_quality(spark, folder, _job_folder(spark, "invoice_line_quality"))


# --- customers -------------------------------------------------------------

def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoices per customer in the default window."""
    return C.orders_per_customer(_window(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase and whole days between them, per customer."""
    return C.customer_activity(_window(spark, folder))


def average_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean active span over all customers of the window."""
    return C.average_active_days(C.customer_activity(_window(spark, folder)))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The five customers with the most invoices."""
    return C.top_customers(C.orders_per_customer(_window(spark, folder)))


def bottom_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The five customers with the fewest invoices."""
    return C.bottom_customers(C.orders_per_customer(_window(spark, folder)))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """Activity span, invoice count and RFM per customer in one table."""
    return C.customer_360(_window(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy again in later months."""
    return H.cohort_retention(_window(spark, folder))


def repeat_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the days between consecutive purchases."""
    return H.repeat_purchase_intervals(_window(spark, folder))


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each return with the purchase that it most likely undoes."""
    return H.match_returns(_window(spark, folder))


# --- products --------------------------------------------------------------

def product_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Net units per product description in the window."""
    return P.product_quantities(_window(spark, folder))


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five descriptions with the highest net units."""
    return P.best_products(P.product_quantities(_window(spark, folder)))


def worst_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five descriptions with the lowest net units."""
    return P.worst_products(P.product_quantities(_window(spark, folder)))


def product_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units, estimated profit and margin per description."""
    return P.product_profit(_window(spark, folder))


def significant_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with positive sales, more than ten units and a margin in (0, 1)."""
    return P.significant_products(P.product_profit(_window(spark, folder)))


def top_profit_margins(spark: SparkSession, folder: str) -> DataFrame:
    """The five significant products with the highest margin, then profit."""
    return P.top_profit_margins(P.significant_products(P.product_profit(_window(spark, folder))))


def profit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Products in the profit table and how many are significant."""
    return P.profit_coverage(P.product_profit(_window(spark, folder)))


def satisfaction_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Purchased units per description as a 0-5 score."""
    return P.satisfaction_scores(_window(spark, folder))


def dissatisfaction_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units per description as a 0-5 score."""
    return P.dissatisfaction_scores(_window(spark, folder))


def product_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Both feedback scores per description, 0 where a side is missing."""
    return P.product_feedback(_window(spark, folder))


def most_dissatisfying_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five products with the highest dissatisfaction score."""
    return P.most_dissatisfying_products(P.product_feedback(_window(spark, folder)))


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each description's lines that are returns, over the whole table."""
    return P.product_return_rates(T.invoice_lines(spark, folder))


def significant_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Products with more than ten lines and a return rate in (0, 1)."""
    return P.significant_returns(P.product_return_rates(T.invoice_lines(spark, folder)))


def top_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The five significant products with the highest return rate."""
    return P.top_return_rates(P.significant_returns(P.product_return_rates(T.invoice_lines(spark, folder))))


def return_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Products with a return rate and how many are significant."""
    return P.return_coverage(P.product_return_rates(T.invoice_lines(spark, folder)))


def product_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every product figure in one table, from a single aggregate."""
    return P.product_scorecard(T.invoice_lines(spark, folder))


def category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, customers and return rate per merchandising category."""
    return sales.category_report(T.invoice_lines(spark, folder), T.product_categories(spark, folder))


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together on more than ten invoices."""
    return sales.basket_pairs(_window(spark, folder))


# --- countries -------------------------------------------------------------

def country_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per country in the window."""
    return G.country_line_counts(_window(spark, folder))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The five countries with the most lines."""
    return G.top_countries(G.country_line_counts(_window(spark, folder)))


def bottom_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The five countries with the fewest lines."""
    return G.bottom_countries(G.country_line_counts(_window(spark, folder)))


def country_points(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts with gazetteer coordinates; unlocated countries dropped."""
    return G.country_points(G.country_line_counts(_window(spark, folder)), T.gazetteer(spark, folder))


def country_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, invoices, customers, sales, returns and coordinates per country."""
    return G.country_scorecard(_window(spark, folder), T.gazetteer(spark, folder))


# --- overview --------------------------------------------------------------

def overview_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct customers and stock codes in the window."""
    return O.overview_counts(_window(spark, folder))


def approx_overview_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of the same two counts."""
    return O.approx_overview_counts(_window(spark, folder))


def refund_share(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices, invoices with a refund line, and their percentage."""
    return O.refund_share(_window(spark, folder))


def monthly_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines per calendar month, with the month's label."""
    return O.monthly_refunds(_window(spark, folder))


def profit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, assumed cost and profit of the window."""
    return O.profit_totals(_window(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales, invoices and customers per month and country, with growth."""
    return sales.monthly_sales(_window(spark, folder))


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Write every chart table of the default-range dashboard; return the headline row."""
    from basketry.plans import jobs
    return jobs.dashboard(spark, folder, _job_folder(spark, "dashboard"))


# --- distributions ---------------------------------------------------------

def order_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of invoices per customer."""
    return D.histogram(C.orders_per_customer(_window(spark, folder)), "order_count", 30)


def active_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of customers' active days."""
    return D.histogram(C.customer_activity(_window(spark, folder)), "active_days", 30)


def active_days_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of customers' active days at 200 points."""
    return D.density_curve(C.customer_activity(_window(spark, folder)), "active_days", 200, 30)


# --- segmentation ----------------------------------------------------------

def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """K-means (k = 5) cluster of every customer on raw RFM."""
    return S.segment_customers(_rfm(spark, folder))


def segment_customers_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """K-means (k = 5) cluster of every customer on min-max scaled RFM."""
    return S.segment_customers_scaled(_rfm(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean RFM per raw-RFM cluster."""
    return S.segment_summary(S.segment_customers(_rfm(spark, folder)))


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and their percentage per raw-RFM cluster."""
    return S.segment_sizes(S.segment_customers(_rfm(spark, folder)))


def scaled_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean raw RFM per cluster of the scaled clustering."""
    return S.scaled_segment_profile(S.segment_customers_scaled(_rfm(spark, folder)))


def label_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Persona and action per customer by cluster spend rank."""
    return S.label_segments(S.segment_customers(_rfm(spark, folder)), T.segment_personas(spark, folder))


def segment_metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    """The rounded segment summary as one row per cluster and metric."""
    return S.segment_metrics_long(S.segment_summary(S.segment_customers(_rfm(spark, folder))))


def segment_persona_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size, share, rounded means, persona and action per cluster."""
    return S.segment_persona_report(S.segment_customers(_rfm(spark, folder)), T.segment_personas(spark, folder))


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia of converged k-means for k = 2..10."""
    return S.elbow_curve(_rfm(spark, folder))


def silhouette_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean Euclidean silhouette for k = 2..10."""
    return S.silhouette_curve(_rfm(spark, folder))


def k_selection_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia and silhouette from the same fit for k = 2..10."""
    return S.k_selection_sweep(_rfm(spark, folder))


def kmeans_quantile_seeded(spark: SparkSession, folder: str) -> DataFrame:
    """Fully determined k-means: monetary bands and ten Lloyd steps."""
    return S.kmeans_quantile_seeded(_rfm(spark, folder))


def silhouette_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated silhouette of the fully determined five-cluster partition."""
    return S.silhouette_estimate(_rfm(spark, folder))


def segments_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """K-means per saved report window with the cluster count it asks for."""
    lines = T.invoice_lines(spark, folder)
    windows = T.report_windows(spark, folder)
    return S.segments_by_window(R.rfm_by_window(lines, windows), windows)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between spend clusters from one saved report window to the next."""
    windows = T.report_windows(spark, folder)
    return S.segment_migration(R.rfm_by_window(T.invoice_lines(spark, folder), windows), windows)


def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the segmentation job (diagnostics, segment tables, merge) and return the segments table."""
    from basketry.plans import jobs
    out = _job_folder(spark, "customer_segmentation")
    jobs.customer_segmentation(spark, folder, out)
    from basketry.streaming.keyed_table import KeyedTable
    table = KeyedTable(spark, f"{out}/segments", ["customer_id"]).read()
    return table.select("customer_id", "recency", "frequency", "monetary", "cluster", "persona", "action")


# --- predictions -----------------------------------------------------------

def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Run the churn job; return the scores of 90 days before the end next to what came true."""
    from basketry.plans import jobs
    return jobs.churn_risk(spark, folder, _job_folder(spark, "churn_risk"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the recommendation job; return the advice of 90 days before the end and whether it was followed."""
    from basketry.plans import jobs
    return jobs.product_recommendations(spark, folder, _job_folder(spark, "product_recommendations"))
