"""Layer jobs: load bronze, load silver, check, publish gold, refresh reports.

A :class:`Warehouse` bundles the session, the table store, the run's load stamp and its
audit trail.  Every job writes through the store and publishes all its tables in one step, so a
rerun after a failure or a stop gives the same tables instead of appended copies.

Silver is staged and validated as a whole before any table is published: if a
dimension key repeats, a product name key matches two products, or a declared
constraint is broken, nothing is published and the previous silver tables stay
as they were.  The six tables are then published at once, together with the list of product
keys, in which every product ever loaded keeps its key.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.functions import name_key
from tidewater.operators.audit import AuditTrail, RunStamp
from tidewater.operators.contract import ContractViolation, enforce, table_contract
from tidewater.operators.joins import broadcast_if_small, lookup_join
from tidewater.operators.keys import surrogate_key
from tidewater.operators.store import TableStore
from tidewater.plans import gold as gold_layer
from tidewater.plans import quality, reports, silver
from tidewater.sources import extracts, landed_files
from tidewater.sources.registry import read_specs, source_registry

_observations = itertools.count()

# Which raw columns each bronze destination binds its fields to.
BRONZE_LAYOUT_COLUMNS = {
    "bronze.supply_chain_data": schemas.ORDER_COLUMNS,
    "bronze.tokenized_access_logs": schemas.ACCESS_LOG_COLUMNS,
}
DICTIONARY_DESTINATION = "etl.field_dictionary"
REGISTRY_DESTINATION = "etl.source_metadata"
QUARANTINE = ("etl", "ingest_rejects")
AUDIT_TABLE = ("etl", "load_audit")
QUALITY_TABLE = ("etl", "quality_report")


@dataclass
class Warehouse:
    """One warehouse run: session, table store, load stamp and audit trail."""

    spark: SparkSession
    store: TableStore
    run: RunStamp = field(default_factory=RunStamp)
    audit: AuditTrail | None = None

    def __post_init__(self):
        if self.audit is None:
            self.audit = AuditTrail(self.run)

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        return cls(spark, TableStore(spark, root))

    def stage_counted(self, df: DataFrame, layer: str, name: str) -> tuple[str, int]:
        """Write ``df`` to a new folder, counting its rows during the write (no second pass)."""
        obs = Observation(f"tw_rows_{next(_observations)}")
        path = self.store.stage(df.observe(obs, F.count(F.lit(1)).alias("rows")), layer, name, self.run)
        return path, int(obs.get["rows"])

    def write_counted(self, df: DataFrame, layer: str, name: str) -> tuple[str, int]:
        path, rows = self.stage_counted(df, layer, name)
        self.store.publish({f"{layer}.{name}": path})
        return path, rows

    def product_keys(self) -> DataFrame:
        """The keys of all products ever loaded."""
        if self.store.exists("silver", "product_keys"):
            return self.store.read("silver", "product_keys")
        return self.spark.createDataFrame([], silver.PRODUCT_KEYS)

    def flush_audit(self) -> None:
        """Append this run's audit records to the audit table (rerunning a run replaces its part)."""
        if self.audit.records:
            self.store.append(self.audit.to_frame(self.spark), *AUDIT_TABLE, part=self.run.run_id)

    def silver(self) -> dict[str, DataFrame]:
        """The published silver tables."""
        return self.store.read_all("silver", schemas.SILVER_TABLES)

    def gold(self) -> gold_layer.Gold:
        return gold_layer.Gold.from_silver(self.silver())


def run_concurrently(tasks: dict[str, Callable[[], object]], max_workers: int = 4) -> dict[str, object]:
    """Run independent Spark jobs from driver threads and wait for all of them.

    Spark schedules jobs submitted from several threads side by side, so
    independent tables are built together instead of one after another.  Every
    task runs to its end; the first error is raised afterwards.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        results, first_error = {}, None
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:  # collected so the other jobs finish and are audited
                first_error = first_error or exc
    if first_error is not None:
        raise first_error
    return results


# ---------------------------------------------------------------------------
# Bronze
# ---------------------------------------------------------------------------
BRONZE_RESULT = T.StructType(
    [
        T.StructField("destination", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
    ]
)


def load_bronze(wh: Warehouse, extract_lines: DataFrame, dictionary_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Load the order, access-log and dictionary files and rebuild the source registry.

    The registry's specs choose each source's files (by file pattern), field
    separator, first data row and line ending; an inactive spec is registered
    but not loaded.  Malformed lines go to the quarantine table.  All tables are
    published at once.  Returns one row per destination with the rows loaded and the
    data lines rejected.
    """
    registry = source_registry(specs, wh.run)
    spec_list = read_specs(registry)
    rejects: list[DataFrame] = []
    tasks: dict[str, Callable[[], tuple[int, object]]] = {}
    staged: dict[str, str] = {}

    def stage(rows: DataFrame, destination: str) -> int:
        staged[destination], n = wh.stage_counted(rows, *destination.split("."))
        return n

    def load_layouts(spec, layouts) -> tuple[int, object]:
        """Load all feeds of one destination together, as each load replaces the table."""
        with wh.audit.step("bronze", spec.destination_table) as step:
            rows = reduce(DataFrame.unionByName, [extracts.ingest_raw_rows(extract_lines, x) for x in layouts])
            step.rows = stage(rows, spec.destination)
        return step.rows, None

    def load_dictionary(spec) -> tuple[int, object]:
        with wh.audit.step("bronze", spec.destination_table) as step:
            loaded = extracts.ingest_field_dictionary(dictionary_lines, spec.first_row)
            step.rows = stage(loaded, spec.destination)
        data_lines = dictionary_lines.where(F.col("line_no") >= spec.first_row).count()
        return step.rows, data_lines - step.rows

    observations: dict[str, Observation] = {}
    layouts: dict[str, list] = {}
    for spec in spec_list:
        if not spec.is_active:
            continue
        if spec.destination in BRONZE_LAYOUT_COLUMNS:
            own = layouts.setdefault(spec.destination, [])
            own.append(spec.layout(BRONZE_LAYOUT_COLUMNS[spec.destination]))
            tasks[spec.destination] = lambda spec=spec, own=own: load_layouts(spec, own)
        elif spec.destination == DICTIONARY_DESTINATION:
            tasks[spec.destination] = lambda spec=spec: load_dictionary(spec)
    for destination, own in layouts.items():
        observations[destination] = obs = Observation(f"tw_rejects_{next(_observations)}")
        rejects.append(extracts.ingest_rejects(extract_lines, own).observe(obs, F.count(F.lit(1)).alias("rows")))
    if rejects:
        quarantine = rejects[0]
        for r in rejects[1:]:
            quarantine = quarantine.unionByName(r)
        tasks["quarantine"] = lambda: (stage(quarantine, ".".join(QUARANTINE)), None)

    def load_registry() -> tuple[int, object]:
        with wh.audit.step("bronze", "source_metadata") as step:
            step.rows = stage(registry, REGISTRY_DESTINATION)
        return step.rows, 0

    tasks[REGISTRY_DESTINATION] = load_registry
    try:
        done = run_concurrently(tasks)
        wh.store.publish(staged)
    finally:
        wh.flush_audit()
    results = []
    for destination, (loaded, rejected) in done.items():
        if destination == "quarantine":
            continue
        if rejected is None:
            rejected = observations[destination]
        results.append((destination, loaded, rejected))
    rows = [(d, int(n), int(r.get["rows"]) if isinstance(r, Observation) else int(r)) for d, n, r in results]
    return wh.spark.createDataFrame(rows, BRONZE_RESULT)


def load_bronze_files(wh: Warehouse, folder: str, specs: DataFrame) -> DataFrame:
    """:func:`load_bronze` from the files in ``folder`` that match the patterns of active sources.

    Returns one row per file: its destination, the data lines loaded and rejected, and the number of the first rejected
    line.  Every file belongs to the first source whose pattern takes it.
    """
    spark = wh.spark
    active = [s for s in read_specs(source_registry(specs, wh.run)) if s.is_active]
    extract_lines = spark.createDataFrame([], schemas.EXTRACT_LINES)
    dictionary_lines = spark.createDataFrame([], schemas.EXTRACT_LINES)
    files, rejects = [], []
    for spec in active:
        starts = spark.read.parquet(wh.store.stage(landed_files.split_starts(spark, folder, spec), "etl", "split_starts", wh.run))
        lines = landed_files.numbered_lines(spark, folder, spec, starts)
        data_lines = lines.where(F.col("line_no") >= spec.first_row).groupBy("file_name").agg(F.count("*").alias("data_lines"))
        named = starts.select("file_name").distinct().join(data_lines, "file_name", "left")
        files.append(named.withColumns({"destination": F.lit(spec.destination), "source_id": F.lit(spec.source_id)}))
        if spec.destination == DICTIONARY_DESTINATION:
            dictionary_lines = dictionary_lines.unionByName(lines)
            rejects.append(extracts.dictionary_rejects(lines, spec.first_row).select("file_name", "line_no"))
        elif spec.destination in BRONZE_LAYOUT_COLUMNS:
            extract_lines = extract_lines.unionByName(lines)
    load_bronze(wh, extract_lines, dictionary_lines, specs)
    rejects.append(wh.store.read(*QUARANTINE).select("file_name", "line_no"))
    rejected = (
        reduce(DataFrame.unionByName, rejects)
        .groupBy("file_name")
        .agg(F.count("*").alias("rows_rejected"), F.min("line_no").alias("first_rejected_line"))
    )
    first = reduce(DataFrame.unionByName, files).groupBy("file_name").agg(F.min_by(F.struct("destination", "data_lines"), "source_id").alias("f"))
    bad = F.coalesce("rows_rejected", F.lit(0))
    return first.join(rejected, "file_name", "left").select(
        "file_name", "f.destination", (F.coalesce("f.data_lines", F.lit(0)) - bad).alias("rows_loaded"), bad.alias("rows_rejected"),
        "first_rejected_line",
    )


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------
SILVER_RESULT = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


class RepeatedProductNameKey(RuntimeError):
    """Two product rows share a name key, so fact rows would be multiplied."""


def refuse_repeated_names(wh: Warehouse, products: DataFrame) -> dict[str, str]:
    """Raise if products share a name key; all such keys are in table etl.product_name_conflicts.

    Without any, returns the folder of that table, now empty, to be published with the products.
    """
    path, conflicts = wh.stage_counted(quality.dq_product_name_conflicts(products), "etl", "product_name_conflicts")
    none = {"etl.product_name_conflicts": path}
    if conflicts:
        wh.store.publish(none)
        raise RepeatedProductNameKey(f"{conflicts} product name keys on several products, see etl.product_name_conflicts")
    return none


def load_silver(
    wh: Warehouse,
    orders: DataFrame,
    logs: DataFrame,
    calendar_start: dt.date = silver.CALENDAR_START,
    calendar_end: dt.date = silver.CALENDAR_END,
) -> DataFrame:
    """Rebuild the four dimensions and two facts; validate all six before publishing any.

    The product dimension is staged first and read back, so both facts use its keys.  Products
    loaded before keep their keys.  On any failure nothing is published, the
    error is recorded in the audit trail and raised.  The six tables are published
    in one step, so a stop at any point leaves either all old ones or all new ones.
    """
    staged: dict[str, tuple[str, int]] = {}

    def stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with wh.audit.step("silver", name) as step:
            path, step.rows = wh.stage_counted(build(), "silver", name)
        staged[name] = (path, step.rows)
        return wh.spark.read.parquet(path)

    keys: dict[str, str] = {}

    def products() -> DataFrame:
        rows = silver.product_rows(orders, logs).persist()
        try:
            keys["silver.product_keys"] = wh.store.stage(silver.product_keys(rows, wh.product_keys()), "silver", "product_keys", wh.run)
            return stage(
                "dim_product",
                lambda: silver.with_product_keys(rows, wh.spark.read.parquet(keys["silver.product_keys"]), wh.run),
            )
        finally:
            rows.unpersist()

    try:
        dims = run_concurrently(
            {
                "dim_department": lambda: stage("dim_department", lambda: silver.dim_department(orders, wh.run)),
                "dim_customer": lambda: stage("dim_customer", lambda: silver.dim_customer(orders, wh.run)),
                "dim_product": products,
                "dim_date": lambda: stage(
                    "dim_date", lambda: silver.dim_date(wh.spark, calendar_start, calendar_end)
                ),
            }
        )
        with wh.audit.step("silver", "validate_product_names"):
            conflicts = refuse_repeated_names(wh, dims["dim_product"])
        run_concurrently(
            {
                "fact_sales": lambda: stage("fact_sales", lambda: silver.fact_sales(orders, dims["dim_product"], wh.run)),
                "fact_access_log": lambda: stage(
                    "fact_access_log", lambda: silver.fact_access_log(logs, dims["dim_product"], wh.run)
                ),
            }
        )
        with wh.audit.step("silver", "validate_contract"):
            enforce(table_contract({n: wh.spark.read.parquet(p) for n, (p, _) in staged.items()}))
        wh.store.publish({f"silver.{name}": path for name, (path, _) in staged.items()} | keys | conflicts)
    finally:
        wh.flush_audit()
    return wh.spark.createDataFrame(
        [(n, staged[n][1]) for n in schemas.SILVER_TABLES], SILVER_RESULT
    )


def key_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Each product of two silver loads with its key in both, and the facts that refer to it after the second."""
    name = name_key("product_name").alias("name_key")
    old = before["dim_product"].select(name, F.col("product_key").alias("key_before"))
    new = after["dim_product"].select(name, F.col("product_key").alias("key_after"), "is_in_catalog")
    used = {
        column: after[table].groupBy("product_key").agg(F.count("*").alias(column))
        for column, table in (("sales_lines", "fact_sales"), ("views", "fact_access_log"))
    }
    rows = old.join(new, "name_key", "full").withColumn("product_key", F.coalesce("key_after", "key_before"))
    for counts in used.values():
        rows = rows.join(counts, "product_key", "left")
    return rows.select(
        "name_key", "product_key", "key_before", "is_in_catalog", *[F.coalesce(c, F.lit(0)).alias(c) for c in used]
    )


def load_audit(wh: Warehouse) -> DataFrame:
    """This run's audit rows, one per load step and per validation that failed."""
    return (
        wh.store.read_appended(*AUDIT_TABLE)
        .where(F.col("run_id") == wh.run.run_id)
        .where(~F.col("step").startswith("validate_") | (F.col("status") != "ok"))
        .select("layer", "step", "rows_written", "status", "error", "seconds")
    )


# ---------------------------------------------------------------------------
# Gold, layers, quality, reports
# ---------------------------------------------------------------------------
GOLD_RESULT = T.StructType(
    [
        T.StructField("view_name", T.StringType()),
        T.StructField("column_count", T.IntegerType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def publish_gold(wh: Warehouse) -> DataFrame:
    """Create or replace the six gold views over the current silver tables."""
    wh.store.attach()
    views = gold_layer.create_gold_views(wh.spark)
    rows = []
    for view in views:
        table = wh.spark.table(f"gold.{view.name}")
        rows.append((view.name, len(table.columns), table.count()))
    return wh.spark.createDataFrame(rows, GOLD_RESULT)


LAYERS_RESULT = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("column_count", T.IntegerType()),
    ]
)


def create_layers(wh: Warehouse) -> DataFrame:
    """Create the bronze, etl, silver and gold namespaces, empty tables and the gold views."""
    empty = {".".join(table): wh.spark.createDataFrame([], schema) for table, schema in schemas.TABLES.items()}
    wh.store.publish({name: wh.store.stage(df, *name.split("."), wh.run) for name, df in empty.items()})
    rows = [(*name.split("."), "table", len(wh.spark.table(name).columns)) for name in empty]
    for view in gold_layer.create_gold_views(wh.spark):
        rows.append(("gold", view.name, "view", len(wh.spark.table(f"gold.{view.name}").columns)))
    return wh.spark.createDataFrame(rows, LAYERS_RESULT)


def run_quality_report(wh: Warehouse, orders: DataFrame, logs: DataFrame) -> DataFrame:
    """Run every check on the published silver tables and write the report."""
    report = quality.quality_report(orders, logs, wh.silver())
    _, _ = wh.write_counted(report, *QUALITY_TABLE)
    return wh.store.read(*QUALITY_TABLE)


DASHBOARD_RESULT = T.StructType(
    [T.StructField("report_name", T.StringType()), T.StructField("rows_written", T.LongType())]
)


def dashboard_refresh(wh: Warehouse, gold: gold_layer.Gold | None = None) -> DataFrame:
    """Recompute every report table behind the dashboard from gold and publish them in one step."""
    gold = gold or wh.gold()

    staged: dict[str, str] = {}

    def refresh(name: str, build) -> int:
        with wh.audit.step("reports", name) as step:
            staged[f"reports.{name}"], step.rows = wh.stage_counted(build(gold), "reports", name)
        return step.rows

    try:
        written = run_concurrently(
            {name: (lambda name=name, build=build: refresh(name, build)) for name, build in reports.REPORTS.items()}
        )
        wh.store.publish(staged)
    finally:
        wh.flush_audit()
    rows = [(name, written[name]) for name in reports.REPORTS]
    return wh.spark.createDataFrame(rows, DASHBOARD_RESULT)


BUILD_RESULT = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def build_warehouse(
    wh: Warehouse,
    extract_lines: DataFrame,
    dictionary_lines: DataFrame,
    specs: DataFrame,
    orders: DataFrame,
    logs: DataFrame,
) -> DataFrame:
    """Bronze load, silver load, quality report and gold views, in order, stopping at the first failure.

    Failing quality checks do not stop the run; they show in the report.  After
    a failed stage the later ones are skipped and their tables stay as they were.
    """

    def bronze() -> int:
        out = load_bronze(wh, extract_lines, dictionary_lines, specs).agg(
            F.sum(F.col("rows_loaded") + F.col("rows_rejected"))
        )
        return int(out.first()[0] or 0)

    def silver_stage() -> int:
        return int(load_silver(wh, orders, logs).agg(F.sum("row_count")).first()[0] or 0)

    def quality_stage() -> int:
        return run_quality_report(wh, orders, logs).count()

    def gold_stage() -> int:
        return publish_gold(wh).count()

    stages = [
        ("load_bronze", bronze),
        ("load_silver", silver_stage),
        ("quality_report", quality_stage),
        ("publish_gold", gold_stage),
    ]
    rows, failed = [], False
    for name, fn in stages:
        if failed:
            rows.append((name, "skipped", 0))
            continue
        try:
            rows.append((name, "ok", fn()))
        except Exception:  # a failed stage is reported and stops the run
            failed = True
            rows.append((name, "failed", 0))
    return wh.spark.createDataFrame(rows, BUILD_RESULT)


def full_refresh(wh: Warehouse, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Replace a table's whole content with ``df`` and return what readers now see."""
    wh.write_counted(df, layer, name)
    return wh.store.read(layer, name)


# ---------------------------------------------------------------------------
# Incremental merge of new order extracts into the sales fact
# ---------------------------------------------------------------------------
def merge_new_order_lines(
    fact: DataFrame,
    new_orders: DataFrame,
    dim_product: DataFrame,
    stamp: RunStamp,
) -> DataFrame:
    """Upsert newly arrived order lines into the sales fact, keyed by ``order_item_id``.

    Lines of the increment replace every fact row with the same order item id;
    the other fact rows keep their ``sales_id`` and load time.  New rows are
    typed exactly as in a full load, get this run's product keys and load time,
    and are numbered after the largest existing ``sales_id``.  The increment's
    ids are broadcast only when their count is within the broadcast bound;
    otherwise the anti join shuffles.  The merged fact is written as a new
    version, so readers switch from the old fact to the merged one at once.
    """
    typed = silver.sales_rows(new_orders)
    lookup = dim_product.select(F.lower(F.trim("product_name")).alias("_dim_key"), "product_key")
    incoming = lookup_join(typed, lookup, F.col(silver._TYPED_MARK), "_dim_key", "left").select(*silver.FACT_SALES_COLUMNS)
    replaced_ids = incoming.where(F.col("order_item_id").isNotNull()).select("order_item_id").distinct()
    kept = fact.join(broadcast_if_small(replaced_ids), "order_item_id", "left_anti").select(*fact.columns)
    base = fact.agg(F.coalesce(F.max("sales_id"), F.lit(0)).alias("_base")).scalar()
    numbered = surrogate_key(incoming, "sales_id").withColumn("sales_id", F.col("sales_id") + base)
    added = numbered.withColumn("dwh_create_date", stamp.column()).select(*fact.columns)
    return kept.unionByName(added)


def incremental_order_load(wh: Warehouse, new_order_lines: DataFrame) -> DataFrame:
    """Merge new order lines into the published sales fact, products that are new among them into their dimension.

    Both tables and the product keys change in one step.  The other tables stay as they are.
    """
    current = wh.store.read_all("silver", ["fact_sales", "dim_product", "product_keys"])
    known = current["dim_product"]
    sold = silver.catalog_products(new_order_lines).withColumn("name_key", name_key("product_name"))
    new = sold.join(known.select(name_key("product_name").alias("name_key")), "name_key", "left_anti").withColumn("copy", F.lit(1))
    try:
        with wh.audit.step("silver", "dim_product_merge") as step:
            keys = wh.store.stage(silver.product_keys(new, current["product_keys"]), "silver", "product_keys", wh.run)
            merged = known.unionByName(silver.with_product_keys(new, wh.spark.read.parquet(keys), wh.run))
            products, step.rows = wh.stage_counted(merged, "silver", "dim_product")
            conflicts = refuse_repeated_names(wh, wh.spark.read.parquet(products))
        with wh.audit.step("silver", "fact_sales_merge") as step:
            merged = merge_new_order_lines(current["fact_sales"], new_order_lines, wh.spark.read.parquet(products), wh.run)
            sales, step.rows = wh.stage_counted(merged, "silver", "fact_sales")
        wh.store.publish({"silver.product_keys": keys, "silver.dim_product": products, "silver.fact_sales": sales} | conflicts)
    finally:
        wh.flush_audit()
    return wh.store.read("silver", "fact_sales")


__all__ = [
    "ContractViolation",
    "RepeatedProductNameKey",
    "Warehouse",
    "build_warehouse",
    "create_layers",
    "dashboard_refresh",
    "full_refresh",
    "incremental_order_load",
    "load_audit",
    "load_bronze",
    "load_silver",
    "merge_new_order_lines",
    "publish_gold",
    "run_quality_report",
]
