"""Runnable jobs: each takes a Spark session and a delivery folder, returns a DataFrame.

A delivery folder holds the landed sources (see :mod:`tidewater.sources.tables`).
Jobs that load or publish write through the warehouse store and return what they wrote, read
back.  The warehouse lies under ``spark.tidewater.warehouse.root``, where product keys stay the same over all
deliveries.  Without that setting, each delivery folder has a warehouse of its own below
``spark.sql.warehouse.dir``, and the catalog shows that of the last job.
Checks and reports build the silver tables they read in the same way a load
would, so each job stands on its own.
"""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import schemas
from tidewater.operators import keys
from tidewater.operators.audit import RunStamp
from tidewater.operators.audit import audit_columns as stamp_rows
from tidewater.operators.contract import table_contract as contract_counts
from tidewater.operators.store import ROOT_SETTING, warehouse_root
from tidewater.plans import behaviour, customers, deliveries, forecasts, layers, profile, quality, reports, silver
from tidewater.plans import gold as gold_layer
from tidewater.plans.layers import Warehouse
from tidewater.session import apply_recommended_settings, ensure_checkpoint_dir
from tidewater.sources import extracts, tables
from tidewater.sources.registry import source_registry as registry_rows
from tidewater.streaming import access_log as streams


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    apply_recommended_settings(spark)
    root = warehouse_root(spark)
    if not spark.conf.get(ROOT_SETTING, None):
        root = f"{root}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
    wh = Warehouse.open(spark, root)
    ensure_checkpoint_dir(spark, f"{wh.store.root}/_checkpoints")
    return wh


class _Silver:
    """The silver tables of one delivery folder, built lazily with one run stamp.

    With ``strict`` the dimensions fail on NULL or conflicting keys, as a load
    does; without it they are built as they are, so checks can report defects.

    The product dimension is staged (written and read back) before a fact uses
    it, as the silver load does, so both facts see the same keys and the
    dimension is computed once.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        self.spark, self.folder, self.strict = spark, folder, strict
        self.wh = _warehouse(spark, folder)
        self.orders = tables.order_lines(spark, folder)
        self.logs = tables.access_logs(spark, folder)
        self.stamp = self.wh.run

    @functools.cached_property
    def dim_department(self) -> DataFrame:
        return silver.dim_department(self.orders, self.stamp, self.strict)

    @functools.cached_property
    def dim_customer(self) -> DataFrame:
        return silver.dim_customer(self.orders, self.stamp, self.strict)

    @functools.cached_property
    def product_keys(self) -> str:
        """The folder with the keys of these products and of all loaded before."""
        keys = silver.product_keys(self.products, self.wh.product_keys())
        return self.wh.store.stage(keys, "silver", "product_keys", self.stamp)

    @functools.cached_property
    def products(self) -> DataFrame:
        return silver.product_rows(self.orders, self.logs)

    @functools.cached_property
    def product_path(self) -> str:
        keys = self.spark.read.parquet(self.product_keys)
        return self.wh.store.stage(silver.with_product_keys(self.products, keys, self.stamp), "silver", "dim_product", self.stamp)

    @functools.cached_property
    def dim_product(self) -> DataFrame:
        return self.spark.read.parquet(self.product_path)

    def publish_products(self, **others: str | list[str]) -> None:
        """Publish the product dimension, at once with ``others``, the folders of silver tables with its keys."""
        conflicts = layers.refuse_repeated_names(self.wh, self.dim_product)
        own = {"product_keys": self.product_keys, "dim_product": self.product_path}
        self.wh.store.publish({f"silver.{name}": path for name, path in {**own, **others}.items()} | conflicts)

    @functools.cached_property
    def dim_date(self) -> DataFrame:
        return silver.dim_date(self.spark)

    @functools.cached_property
    def fact_sales(self) -> DataFrame:
        return silver.fact_sales(self.orders, self.dim_product, self.stamp)

    @functools.cached_property
    def fact_access_log(self) -> DataFrame:
        return silver.fact_access_log(self.logs, self.dim_product, self.stamp)

    @functools.cached_property
    def sales(self) -> DataFrame:
        """The sales fact for readers that need no generated ids, which cost two shuffles."""
        return silver.fact_sales(self.orders, self.dim_product, self.stamp, keyed=False)

    @functools.cached_property
    def views(self) -> DataFrame:
        """The page-view fact for readers that need no generated ids."""
        return silver.fact_access_log(self.logs, self.dim_product, self.stamp, keyed=False)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.SILVER_TABLES}

    def gold(self) -> gold_layer.Gold:
        """The gold layer for reports: the facts without generated ids, which no report reads."""
        return gold_layer.Gold.from_silver(self.tables() | {"fact_sales": self.sales, "fact_access_log": self.views})


def _written(s: _Silver, name: str) -> DataFrame:
    """Publish one silver table, a fact together with its product dimension, and return it read back."""
    if name == "dim_product":
        s.publish_products()
        return s.wh.store.read("silver", name)
    if name in ("fact_sales", "fact_access_log"):
        path, _ = s.wh.stage_counted(getattr(s, name), "silver", name)
        s.publish_products(**{name: path})
    else:
        s.wh.write_counted(getattr(s, name), "silver", name)
    return s.wh.store.read("silver", name)


def _gold_view(spark: SparkSession, folder: str, view: gold_layer.GoldView, silver_table: str) -> DataFrame:
    """Publish a silver table and the gold view over it, and return the view."""
    _written(_Silver(spark, folder, strict=True), silver_table)
    return gold_layer.create_gold_view(spark, view)


# ---------------------------------------------------------------------------
# Bronze ingest
# ---------------------------------------------------------------------------
def ingest_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order extract files into bronze.supply_chain_data (53 raw text fields per line)."""
    wh = _warehouse(spark, folder)
    lines = tables.extract_lines(spark, folder)
    wh.write_counted(extracts.ingest_rejects(lines, [extracts.ORDERS_LAYOUT]), "etl", "ingest_rejects_orders")
    wh.write_counted(extracts.ingest_orders_csv(lines), "bronze", "supply_chain_data")
    return wh.store.read("bronze", "supply_chain_data")


def ingest_access_log_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the access-log extract files into bronze.tokenized_access_logs (8 raw text fields per line)."""
    wh = _warehouse(spark, folder)
    lines = tables.extract_lines(spark, folder)
    wh.write_counted(extracts.ingest_rejects(lines, [extracts.ACCESS_LOG_LAYOUT]), "etl", "ingest_rejects_access")
    wh.write_counted(extracts.ingest_access_log_csv(lines), "bronze", "tokenized_access_logs")
    return wh.store.read("bronze", "tokenized_access_logs")


def ingest_field_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Load the field dictionary file into etl.field_dictionary."""
    wh = _warehouse(spark, folder)
    wh.write_counted(extracts.ingest_field_dictionary(tables.dictionary_lines(spark, folder)), "etl", "field_dictionary")
    return wh.store.read("etl", "field_dictionary")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the extract lines whose field count does not fit their file's layout."""
    wh = _warehouse(spark, folder)
    wh.write_counted(extracts.ingest_rejects(tables.extract_lines(spark, folder)), *layers.QUARANTINE)
    return wh.store.read(*layers.QUARANTINE)


def source_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild etl.source_metadata from the source specs."""
    wh = _warehouse(spark, folder)
    wh.write_counted(registry_rows(tables.source_specs(spark, folder), wh.run), "etl", "source_metadata")
    return wh.store.read("etl", "source_metadata")


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which order-file columns the field dictionary describes, and which entries match no column.

    Names are space-trimmed and compared case-insensitively.  One row per header
    (``described`` true or false) plus one per unmatched entry (``described`` NULL).
    """
    entries = extracts.ingest_field_dictionary(tables.dictionary_lines(spark, folder)).select(
        F.trim("field_name").alias("entry")
    )
    entry_keys = entries.select(F.lower("entry").alias("_k")).distinct()
    headers = spark.createDataFrame([(h,) for h in schemas.ORDER_FILE_HEADERS], "column_name string").withColumn(
        "_k", F.lower("column_name")
    )
    described = headers.join(entry_keys.withColumn("_hit", F.lit(True)), "_k", "left").select(
        "column_name", F.coalesce("_hit", F.lit(False)).alias("described")
    )
    unmatched = (
        entries.withColumn("_k", F.lower("entry"))
        .join(headers.select("_k"), "_k", "left_anti")
        .select(F.col("entry").alias("column_name"), F.lit(None).cast("boolean").alias("described"))
        .distinct()
    )
    return described.unionByName(unmatched)


def profile_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """What every column of the delivered order lines and page views holds, over all rows."""
    orders, logs = tables.order_lines(spark, folder), tables.access_logs(spark, folder)
    return profile.column_profile(orders, "order_lines").unionByName(profile.column_profile(logs, "access_logs"))


# ---------------------------------------------------------------------------
# Table management operators, shown on the bronze access log
# ---------------------------------------------------------------------------
def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace bronze.tokenized_access_logs with the delivered page views; reruns never append."""
    wh = _warehouse(spark, folder)
    return layers.full_refresh(wh, tables.access_logs(spark, folder), "bronze", "tokenized_access_logs")


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Number the delivered page views 1..n (``row_key``), repeatably for the same input."""
    logs = tables.access_logs(spark, folder)
    keyed = keys.surrogate_key(logs, "row_key")
    return keyed.select(*schemas.ACCESS_LOG_COLUMNS, "row_key")


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp every delivered page view with this run's single load timestamp."""
    return stamp_rows(tables.access_logs(spark, folder), RunStamp())


def create_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Create the four namespaces, their empty tables and the gold views."""
    return layers.create_layers(_warehouse(spark, folder))


def table_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the declared silver constraints, per table, column and rule."""
    return contract_counts(_Silver(spark, folder).tables())


# ---------------------------------------------------------------------------
# Layer jobs
# ---------------------------------------------------------------------------
def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Whole bronze job: ingest the extract files and the dictionary, rebuild the source registry."""
    wh = _warehouse(spark, folder)
    return layers.load_bronze(
        wh, tables.extract_lines(spark, folder), tables.dictionary_lines(spark, folder), tables.source_specs(spark, folder)
    )


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Whole silver job: stage, validate and publish the four dimensions and two facts."""
    wh = _warehouse(spark, folder)
    return layers.load_silver(wh, tables.order_lines(spark, folder), tables.access_logs(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bronze and silver jobs and return their audit rows, failed steps included."""
    wh = _warehouse(spark, folder)
    try:
        layers.load_bronze(
            wh,
            tables.extract_lines(spark, folder),
            tables.dictionary_lines(spark, folder),
            tables.source_specs(spark, folder),
        )
        layers.load_silver(wh, tables.order_lines(spark, folder), tables.access_logs(spark, folder))
    except Exception:  # the failure is recorded in the audit rows returned below
        pass
    return layers.load_audit(wh)


def publish_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver from the delivered bronze tables, then create or replace the six gold views."""
    wh = _warehouse(spark, folder)
    layers.load_silver(wh, tables.order_lines(spark, folder), tables.access_logs(spark, folder))
    return layers.publish_gold(wh)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver quality check as one pass/fail line."""
    s = _Silver(spark, folder)
    return quality.quality_report(s.orders, s.logs, s.tables())


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end run: bronze, silver, quality report, gold views; stops at the first failure."""
    wh = _warehouse(spark, folder)
    return layers.build_warehouse(
        wh,
        tables.extract_lines(spark, folder),
        tables.dictionary_lines(spark, folder),
        tables.source_specs(spark, folder),
        tables.order_lines(spark, folder),
        tables.access_logs(spark, folder),
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver, then recompute and publish every dashboard report table from gold."""
    wh = _warehouse(spark, folder)
    layers.load_silver(wh, tables.order_lines(spark, folder), tables.access_logs(spark, folder))
    return layers.dashboard_refresh(wh)


def incremental_order_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order lines of newly landed extract files into the published sales fact, which the first call loads."""
    wh = _warehouse(spark, folder)
    if not all(wh.store.exists("silver", name) for name in schemas.SILVER_TABLES):
        layers.load_silver(wh, tables.order_lines(spark, folder), tables.access_logs(spark, folder))
    new_lines = extracts.ingest_orders_csv(tables.extract_lines(spark, folder))
    return layers.incremental_order_load(wh, new_lines)


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------
def _stream_source(folder: str, table: str = "access_logs") -> str:
    """The delivered files of a table as a glob: a file stream source lists a folder or a glob, not one file."""
    return f"{folder.rstrip('/')}/{table}*.parquet"


def _stream_name(wh: Warehouse, folder: str) -> str:
    """A name for the stream over the page views in ``folder``.

    It is the same on every call, so a stream goes on where it stopped and reads only files that
    arrived since.  A replaced ``access_logs.parquet`` is another delivery, whose stream starts anew.
    """
    delivery = f"{folder.rstrip('/')}/access_logs.parquet"
    return hashlib.sha256(f"{delivery} {wh.store.modified(delivery)}".encode()).hexdigest()[:16]


def stream_access_log_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered page views into the published page-view fact, and return all of it.

    The first call empties the fact and publishes the products; later ones add the files that arrived since.  A load of the fact in
    between replaces it, and the stream then starts anew.
    """
    wh = _warehouse(spark, folder)
    stream = f"views_{_stream_name(wh, folder)}"
    begun = wh.store.folders("silver", "fact_access_log")[:1]
    if not begun or f"_{stream}_" not in begun[0]:
        s = _Silver(spark, folder)
        stream = f"{stream}_{s.stamp.run_id}"
        none = silver.fact_access_log(s.logs.limit(0), s.dim_product, s.stamp)
        s.publish_products(fact_access_log=wh.store.stage(none, "silver", "fact_access_log", mark=f"_{stream}_start"))
    else:
        stream = begun[0][begun[0].index(stream) : -len("_start")]
    arriving = streams.access_log_stream(spark, _stream_source(folder))
    streams.start_published_fact_stream(wh, arriving, stream, lambda views: (views, None)).awaitTermination()
    return wh.store.read("silver", "fact_access_log")


def stream_access_log_silver_published(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver and publish gold, then stream the page views of extract files into the fact; returns the gold view."""
    wh = _warehouse(spark, folder)
    layers.load_silver(wh, tables.order_lines(spark, folder), tables.access_logs(spark, folder))
    layers.publish_gold(wh)
    arriving = spark.readStream.schema(schemas.EXTRACT_LINES).parquet(_stream_source(folder, "extract_lines"))
    streams.start_published_fact_stream(wh, arriving, f"lines_{wh.run.run_id}", streams.access_log_lines).awaitTermination()
    return spark.table("gold.fact_access_logs")


def hourly_product_views_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming views per product name key and event hour, late rows included; each call adds newly arrived files."""
    wh = _warehouse(spark, folder)
    base = f"{wh.store.root}/streams/hourly_product_views/{_stream_name(wh, folder)}"
    target, checkpoint = f"{base}/rows", f"{base}/checkpoint"
    query = streams.start_hourly_views_stream(spark, _stream_source(folder), target, checkpoint)
    query.awaitTermination()
    return streams.read_hourly_views(spark, target)


# ---------------------------------------------------------------------------
# Silver tables
# ---------------------------------------------------------------------------
def dim_department(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_Silver(spark, folder, strict=True), "dim_department")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_Silver(spark, folder, strict=True), "dim_customer")


def dim_customer_most_frequent(spark: SparkSession, folder: str) -> DataFrame:
    return silver.dim_customer_most_frequent(tables.order_lines(spark, folder), RunStamp())


def mask_email(spark: SparkSession, folder: str) -> DataFrame:
    return silver.masked_emails(tables.order_lines(spark, folder))


def catalog_products(spark: SparkSession, folder: str) -> DataFrame:
    return silver.catalog_products(tables.order_lines(spark, folder))


def log_only_products(spark: SparkSession, folder: str) -> DataFrame:
    return silver.log_only_products(tables.access_logs(spark, folder), tables.order_lines(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_Silver(spark, folder, strict=True), "dim_product")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_Silver(spark, folder, strict=True), "dim_date")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_Silver(spark, folder, strict=True), "fact_sales")


def fact_access_log(spark: SparkSession, folder: str) -> DataFrame:
    return _written(_Silver(spark, folder, strict=True), "fact_access_log")


def fact_sales_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact written by order month, so that reports on some months read only their files.

    Lines without an order date are in a partition of their own, with a NULL ``order_month``.
    Busy months are split over several tasks and files, quiet ones are written by one.
    """
    s = _Silver(spark, folder, strict=True)
    month = F.floor(F.col("order_date_key") / 100).cast("int")
    rows = s.fact_sales.withColumn("order_month", month).hint("rebalance", "order_month")
    path = s.wh.store.stage(rows, "silver", "fact_sales_by_month", s.stamp, ("order_month",))
    months = s.wh.store.subfolders(path)
    s.publish_products(**({"fact_sales_by_month": months} if months else {}))
    written = spark.read.schema(rows.schema).parquet(path)
    return written.withColumn("order_month", F.col("order_month").cast("int"))


# ---------------------------------------------------------------------------
# Customers and visitors
# ---------------------------------------------------------------------------
def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each address in the delivered page views, ended by 30 minutes without a view."""
    return behaviour.visitor_sessions(tables.access_logs(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of products is ordered together, against what chance would give."""
    return behaviour.products_bought_together(tables.order_lines(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's segment and address over time, for reports by the address at order time."""
    return behaviour.customer_history(tables.order_lines(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the customers won in a month order again in each later month."""
    return customers.customer_retention(tables.order_lines(spark, folder))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every customer by how recently, how often and for how much they ordered."""
    return customers.customer_value_scores(tables.order_lines(spark, folder))


def sales_by_address_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit by where customers lived when they ordered."""
    return behaviour.sales_by_address_at_order_time(tables.order_lines(spark, folder))


def views_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """How often each ordered product was viewed in the week before the order."""
    return behaviour.views_before_order(tables.order_lines(spark, folder), tables.access_logs(spark, folder))


# ---------------------------------------------------------------------------
# Forecasts and deliveries
# ---------------------------------------------------------------------------
def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of every product in the three months from November 2017 on, from its order history."""
    return forecasts.demand_forecast(tables.order_lines(spark, folder))


def late_delivery_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each line ordered since July 2017 is to arrive late, learned from earlier orders."""
    return forecasts.late_delivery_forecast(tables.order_lines(spark, folder))


def order_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that the next delivery adds, drops or changes, and in which columns."""
    return deliveries.order_line_changes(tables.order_lines(spark, folder), tables.order_lines_next(spark, folder))


def near_matching_products(spark: SparkSession, folder: str) -> DataFrame:
    """Viewed products that the next delivery sells under a slightly different name."""
    return deliveries.near_matching_products(tables.order_lines_next(spark, folder), tables.access_logs(spark, folder))


def reload_silver_stable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver from the delivered order lines, then from the next delivery, and show what became of each product's key."""
    wh = _warehouse(spark, folder)
    logs = tables.access_logs(spark, folder)
    layers.load_silver(wh, tables.order_lines(spark, folder), logs)
    before = wh.silver()
    wh = _warehouse(spark, folder)
    layers.load_silver(wh, tables.order_lines_next(spark, folder), logs)
    return layers.key_changes(before, wh.silver())


# ---------------------------------------------------------------------------
# Gold views
# ---------------------------------------------------------------------------
def gold_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_view(spark, folder, gold_layer.DIM_CUSTOMERS, "dim_customer")


def gold_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_view(spark, folder, gold_layer.DIM_PRODUCTS, "dim_product")


def gold_dim_departments(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_view(spark, folder, gold_layer.DIM_DEPARTMENTS, "dim_department")


def gold_dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_view(spark, folder, gold_layer.DIM_DATES, "dim_date")


def gold_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_view(spark, folder, gold_layer.FACT_SALES, "fact_sales")


def gold_fact_access_logs(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_view(spark, folder, gold_layer.FACT_ACCESS_LOGS, "fact_access_log")


# ---------------------------------------------------------------------------
# Quality checks
# ---------------------------------------------------------------------------
def _check(name: str, *tables_needed: str):
    fn = getattr(quality, name)

    def run(spark: SparkSession, folder: str) -> DataFrame:
        s = _Silver(spark, folder)
        return fn(*[getattr(s, t) for t in tables_needed])

    run.__name__ = name
    run.__doc__ = fn.__doc__
    return run


dq_customer_key = _check("dq_customer_key", "dim_customer")
dq_customer_whitespace = _check("dq_customer_whitespace", "dim_customer")
dq_customer_countries = _check("dq_customer_countries", "dim_customer")
dq_product_key = _check("dq_product_key", "dim_product")
dq_catalog_card_id = _check("dq_catalog_card_id", "dim_product")
dq_catalog_split = _check("dq_catalog_split", "dim_product")
dq_product_whitespace = _check("dq_product_whitespace", "dim_product")
dq_product_name_conflicts = _check("dq_product_name_conflicts", "dim_product")
dq_department_key = _check("dq_department_key", "dim_department")
dq_department_whitespace = _check("dq_department_whitespace", "dim_department")
dq_date_key = _check("dq_date_key", "dim_date")
dq_date_range = _check("dq_date_range", "dim_date")
dq_sales_key = _check("dq_sales_key", "fact_sales")
dq_unmatched_products = _check("dq_unmatched_products", "sales")
dq_unmatched_customers = _check("dq_unmatched_customers", "sales")
dq_ship_before_order = _check("dq_ship_before_order", "sales", "dim_date")
dq_sales_formula = _check("dq_sales_formula", "sales")
dq_item_total_formula = _check("dq_item_total_formula", "sales")
dq_delivery_statuses = _check("dq_delivery_statuses", "sales")
dq_order_statuses = _check("dq_order_statuses", "sales")
dq_log_key = _check("dq_log_key", "fact_access_log")
dq_unmatched_log_products = _check("dq_unmatched_log_products", "views")
dq_url_whitespace = _check("dq_url_whitespace", "fact_access_log")
dq_invalid_ips = _check("dq_invalid_ips", "views")
dq_invalid_ips_strict = _check("dq_invalid_ips_strict", "views")
dq_sales_row_counts = _check("dq_sales_row_counts", "orders", "sales")
dq_log_row_counts = _check("dq_log_row_counts", "logs", "views")


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------
def _report(name: str):
    fn = reports.REPORTS[name]

    def run(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_Silver(spark, folder).gold())

    run.__name__ = name
    run.__doc__ = fn.__doc__
    return run


headline_kpis = _report("headline_kpis")
product_views_vs_sales = _report("product_views_vs_sales")
kpi_slices = _report("kpi_slices")
kpi_matrix = _report("kpi_matrix")
executive_trend = _report("executive_trend")
financial_summary = _report("financial_summary")
sales_by_category = _report("sales_by_category")
customer_segments = _report("customer_segments")
digital_traffic = _report("digital_traffic")
shipping_performance = _report("shipping_performance")
top_products = _report("top_products")
geo_summary = _report("geo_summary")
approx_distinct_visitors = _report("approx_distinct_visitors")
order_value_quantiles = _report("order_value_quantiles")
