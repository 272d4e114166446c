"""End-to-end loads through the table store."""

import pytest
from pyspark.sql import functions as F

from helpers import logs, orders
from tidewater import schemas
from tidewater.plans import layers
from tidewater.plans.layers import Warehouse
from tidewater.sources import tables


def test_bronze_load_counts_and_rerun(spark, small, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    args = (tables.extract_lines(spark, small), tables.dictionary_lines(spark, small), tables.source_specs(spark, small))
    first = {r.destination: (r.rows_loaded, r.rows_rejected) for r in layers.load_bronze(wh, *args).collect()}
    assert set(first) == {"bronze.supply_chain_data", "bronze.tokenized_access_logs", "etl.field_dictionary", "etl.source_metadata"}
    assert first["etl.field_dictionary"] == (52, 0) and first["etl.source_metadata"] == (4, 0)
    data_lines = tables.extract_lines(spark, small).where("line_no > 1")
    orders_lines = data_lines.where(F.col("file_name").startswith("orders_")).count()
    assert sum(first["bronze.supply_chain_data"]) == orders_lines
    wh2 = Warehouse.open(spark, f"{scratch}/wh")
    second = {r.destination: (r.rows_loaded, r.rows_rejected) for r in layers.load_bronze(wh2, *args).collect()}
    assert first == second
    assert wh2.store.read("bronze", "supply_chain_data").count() == first["bronze.supply_chain_data"][0]


def test_silver_load_publishes_and_reruns_identically(spark, small, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    o, lg = tables.order_lines(spark, small), tables.access_logs(spark, small)
    counts = {r.table_name: r.row_count for r in layers.load_silver(wh, o, lg).collect()}
    assert counts["fact_sales"] == o.count() and counts["fact_access_log"] == lg.count()
    keys1 = {(r.product_key, r.product_name) for r in wh.store.read("silver", "dim_product").collect()}
    wh2 = Warehouse.open(spark, f"{scratch}/wh")
    layers.load_silver(wh2, o.repartition(3), lg.repartition(5))
    keys2 = {(r.product_key, r.product_name) for r in wh2.store.read("silver", "dim_product").collect()}
    assert keys1 == keys2
    audit = layers.load_audit(wh2).collect()
    assert {r.step for r in audit} == set(schemas.SILVER_TABLES) and all(r.status == "ok" for r in audit)
    views = {r.view_name: (r.column_count, r.row_count) for r in layers.publish_gold(wh2).collect()}
    assert views["fact_sales"] == (28, counts["fact_sales"]) and views["dim_customers"][0] == 11


def test_failed_silver_load_publishes_nothing(spark, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    good = orders(spark, {})
    layers.load_silver(wh, good, logs(spark, {}))
    before = wh.store.folders("silver", "fact_sales")
    bad = orders(spark, {"department_name": "Outdoors"}, {"department_name": "Fitness", "order_item_id": "2"})
    with pytest.raises(Exception):
        layers.load_silver(Warehouse.open(spark, f"{scratch}/wh"), bad, logs(spark, {}))
    assert wh.store.folders("silver", "fact_sales") == before


def test_repeated_product_name_key_is_refused(spark, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    two_prices = orders(spark, {"order_item_product_price": "10.00"}, {"order_item_product_price": "12.00", "order_item_id": "2"})
    with pytest.raises(layers.RepeatedProductNameKey):
        layers.load_silver(wh, two_prices, logs(spark, {}))
    assert not wh.store.exists("silver", "fact_sales")
    assert any(r.status == "failed" for r in wh.audit.records)


def test_full_refresh_twice_keeps_one_copy(spark, small, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    lg = tables.access_logs(spark, small)
    layers.full_refresh(wh, lg, "bronze", "tokenized_access_logs")
    again = layers.full_refresh(wh, lg, "bronze", "tokenized_access_logs")
    assert again.count() == lg.count()
    assert again.exceptAll(lg).count() == 0 and lg.exceptAll(again).count() == 0


def test_create_layers_lists_sixteen_objects(spark, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    rows = layers.create_layers(wh).collect()
    assert len(rows) == 16
    got = {(r.layer, r.object_name): (r.kind, r.column_count) for r in rows}
    assert got[("bronze", "supply_chain_data")] == ("table", 53)
    assert got[("etl", "source_metadata")] == ("table", 18)
    assert got[("gold", "fact_sales")] == ("view", 28)
    assert wh.store.read("silver", "fact_sales").count() == 0


def test_incremental_merge_replaces_and_appends(spark, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    layers.load_silver(wh, orders(spark, {}, {"order_item_id": "1001"}), logs(spark, {}))
    new = orders(spark, {"order_item_id": "1001", "sales": "55.00"}, {"order_item_id": "1002"})
    merged = layers.incremental_order_load(wh, new).collect()
    by_item = {r.order_item_id: r for r in merged}
    assert sorted(by_item) == [1000, 1001, 1002]
    assert str(by_item[1001].sales_amount) == "55.00"
    assert by_item[1000].sales_id in (1, 2) and sorted(r.sales_id for r in merged)[-1] == 4


def test_audit_rows_cover_every_load_step(spark, small, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    layers.load_bronze(wh, tables.extract_lines(spark, small), tables.dictionary_lines(spark, small), tables.source_specs(spark, small))
    layers.load_silver(wh, tables.order_lines(spark, small), tables.access_logs(spark, small))
    rows = layers.load_audit(wh).collect()
    steps = {(r.layer, r.step) for r in rows}
    bronze = {("bronze", s) for s in ["supply_chain_data", "tokenized_access_logs", "field_dictionary", "source_metadata"]}
    assert steps == bronze | {("silver", s) for s in schemas.SILVER_TABLES}
    assert all(r.status == "ok" and r.error is None and r.seconds >= 0 for r in rows)


def test_all_feeds_of_a_destination_are_loaded(spark, small, scratch):
    lines, specs = tables.extract_lines(spark, small), tables.source_specs(spark, small)
    own = lines.where(F.col("file_name").startswith("orders_"))
    both = lines.unionByName(own.withColumn("file_name", F.regexp_replace("file_name", "^orders_", "extra_")))
    extra = specs.where("destination_table = 'supply_chain_data' AND coalesce(is_active, true)").withColumns(
        {"source_name": F.lit("extra orders"), "source_file_name": F.lit("extra_*.csv")}
    )
    dictionary = tables.dictionary_lines(spark, small)
    once = layers.load_bronze(Warehouse.open(spark, f"{scratch}/a"), lines, dictionary, specs).collect()
    twice = layers.load_bronze(Warehouse.open(spark, f"{scratch}/b"), both, dictionary, specs.unionByName(extra)).collect()
    counts = [{r.destination: (r.rows_loaded, r.rows_rejected) for r in x}["bronze.supply_chain_data"] for x in (once, twice)]
    assert counts[1] == (2 * counts[0][0], 2 * counts[0][1])


def test_audit_shows_the_validation_that_failed(spark, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    two_prices = orders(spark, {"order_item_product_price": "10.00"}, {"order_item_product_price": "12.00", "order_item_id": "2"})
    with pytest.raises(layers.RepeatedProductNameKey):
        layers.load_silver(wh, two_prices, logs(spark, {}))
    failed = layers.load_audit(wh).where("status = 'failed'").collect()
    assert [r.step for r in failed] == ["validate_product_names"] and "1 product name keys" in failed[0].error


def test_gold_view_follows_the_silver_table(spark, small):
    from tidewater import jobs

    found = jobs.gold_dim_departments(spark, small)
    assert spark.table("gold.dim_departments").count() == found.count() > 0


def test_a_stop_at_any_step_leaves_gold_all_old_or_all_new(spark, scratch, monkeypatch):
    """Publishing stops one statement later each time, until it runs through."""
    wh = Warehouse.open(spark, f"{scratch}/wh")
    layers.load_silver(wh, orders(spark, {}), logs(spark, {}))
    layers.publish_gold(wh)

    def counts():
        return tuple(spark.table(f"gold.{view}").count() for view in ("fact_sales", "fact_access_logs", "dim_products"))

    publish, staged = wh.store.publish, {}
    monkeypatch.setattr(wh.store, "publish", lambda tables: staged.update(tables) if "silver.fact_sales" in tables else publish(tables))
    layers.load_silver(wh, orders(spark, {}, {"order_item_id": "1001", "product_name": "Lantern"}), logs(spark, {}, {}, {}))
    assert len(staged) == 8 and counts() == (1, 1, 1)
    sql, left, seen = spark.sql, 0, []
    while not seen or seen[-1] is not None:
        calls = iter(range(left))

        def statement(text, *args, calls=calls, **kwargs):
            if next(calls, None) is None:
                raise KeyboardInterrupt
            return sql(text, *args, **kwargs)

        monkeypatch.setattr(spark, "sql", statement)
        try:
            publish(staged)
            seen.append(None)
        except KeyboardInterrupt:
            left += 4
            monkeypatch.setattr(spark, "sql", sql)
            seen.append(counts())
    monkeypatch.setattr(spark, "sql", sql)
    assert counts() == (2, 3, 2) and len(seen) > 2 and set(seen[:-1]) <= {(1, 1, 1), (2, 3, 2)}


def test_products_keep_their_keys_in_later_loads(spark, scratch):
    def load(sold, viewed, fails=False):
        wh = Warehouse.open(spark, f"{scratch}/wh")
        lines = orders(spark, *[{"product_name": n, "order_item_id": str(i)} for i, n in enumerate(sold)])
        if fails:
            lines = lines.unionByName(orders(spark, {"customer_id": None, "product_name": "Never"}))
        views = logs(spark, *[{"product": n} for n in viewed])
        try:
            layers.load_silver(wh, lines, views)
        except Exception:
            assert fails
        names = {r.product_key: r.product_name for r in wh.store.read("silver", "dim_product").collect()}
        facts = wh.store.read("silver", "fact_sales").select("product_key", "order_item_id").collect()
        if not fails:
            assert all(names[r.product_key].lower() == sold[r.order_item_id].lower().strip() for r in facts)
        return {name.lower(): key for key, name in names.items()}

    first = load(["Tent", "Stove", "Rope"], ["Gift card"])
    assert sorted(first.values()) == [1, 2, 3, 4]
    second = load([" tent", "Gift Card", "Boots"], ["Stove"])
    assert {n: second[n] for n in ("tent", "gift card", "stove")} == {n: first[n] for n in ("tent", "gift card", "stove")}
    assert second["boots"] == 5
    assert load(["Axe"], [], fails=True) == second
    third = load(["Rope", "Axe"], ["Boots"])
    assert third == {"rope": first["rope"], "axe": 6, "boots": 5}


def test_a_merged_increment_gives_new_products_their_keys(spark, scratch):
    wh = Warehouse.open(spark, f"{scratch}/wh")
    layers.load_silver(wh, orders(spark, {}), logs(spark, {"product": "Gift card"}))
    layers.publish_gold(wh)
    merged = layers.incremental_order_load(wh, orders(spark, {"order_item_id": "2", "product_name": "Lantern"}, {"order_item_id": "3"}))
    names = {r.product_key: r.product_name for r in spark.table("gold.dim_products").collect()}
    assert sorted(names.values()) == ["Gift card", "Lantern", "Trail Tent"]
    assert {r.order_item_id: names[r.product_key] for r in merged.collect()} == {1000: "Trail Tent", 2: "Lantern", 3: "Trail Tent"}
