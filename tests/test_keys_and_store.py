"""Generated keys, load stamps and the table store."""

from collections import Counter

from pyspark.sql import functions as F

from tidewater.operators import keys as generated_keys
from tidewater.operators.audit import RunStamp, audit_columns
from tidewater.operators.keys import surrogate_key
from tidewater.operators.store import TableStore


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_surrogate_key_numbers_every_row_once(spark):
    base = spark.range(0, 500).select((F.col("id") % 37).alias("a"), (F.col("id") % 5).cast("string").alias("b"))
    keyed = surrogate_key(base, "k", buckets=7)
    keys = sorted(r.k for r in keyed.collect())
    assert keys == list(range(1, 501))
    assert _rows(keyed, ["a", "b"]) == _rows(base, ["a", "b"])


def test_surrogate_key_is_independent_of_partitioning(spark):
    base = spark.range(0, 300).select((F.col("id") * 7 % 101).alias("a"), F.lit(None).cast("string").alias("b"))
    one = {(r.a, r.k) for r in surrogate_key(base.coalesce(1), "k", buckets=5).collect()}
    many = {(r.a, r.k) for r in surrogate_key(base.repartition(9), "k", buckets=5).collect()}
    assert one == many


def test_surrogate_key_splits_a_hot_group_of_copies(spark):
    hot = spark.range(0, 1000).select(F.lit("same").alias("v"))
    cold = spark.range(0, 10).select(F.col("id").cast("string").alias("v"))
    keyed = surrogate_key(hot.unionByName(cold), "k", buckets=3, chunk_rows=64)
    keys = [r.k for r in keyed.collect()]
    assert sorted(keys) == list(range(1, 1011))


def test_rows_without_many_copies_are_numbered_in_small_parts_and_never_collapsed(spark, monkeypatch):
    monkeypatch.setattr(generated_keys, "ROWS_PER_PARTITION", 20)
    keyed = surrogate_key(spark.range(500).select((F.col("id") % 490).alias("a"), F.lit("text").alias("b")), "k")
    assert "Aggregate" not in keyed._jdf.queryExecution().optimizedPlan().toString()
    assert keyed.rdd.getNumPartitions() == 25 and sorted(r.k for r in keyed.collect()) == list(range(1, 501))


def test_counting_before_numbering_computes_only_the_columns_that_spread_the_rows(spark):
    base = spark.range(2000).select((F.col("id") % 2).alias("a"), F.col("id").alias("b"))
    keyed = surrogate_key(base, "k", buckets=50, chunk_rows=64, spread_by=["a"])
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 2001)) and _rows(keyed, ["a", "b"]) == _rows(base, ["a", "b"])
    surrogate_key(base.withColumn("b", F.raise_error(F.lit("computed"))), "k", spread_by=["a"])


def test_audit_columns_one_stamp(spark):
    stamp = RunStamp()
    df = audit_columns(spark.range(5), stamp)
    assert {r.dwh_create_date for r in df.collect()} == {stamp.at}


def test_store_replaces_atomically_and_ignores_what_is_only_staged(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh", register=False)
    store.write(spark.range(3), "bronze", "t")
    store.write(spark.range(5), "bronze", "t")
    assert store.read("bronze", "t").count() == 5
    store.stage(spark.range(100), "bronze", "t")
    assert store.read("bronze", "t").count() == 5


def test_tables_that_another_process_publishes_meanwhile_stay(spark, scratch, monkeypatch):
    store, other = (TableStore(spark, f"{scratch}/wh", register=False) for _ in range(2))
    store.write(spark.range(1), "shop", "first")
    look, waiting = store.subfolders, ["other"]

    def look_and_wait(path):
        seen = look(path)
        while waiting:
            other.write(spark.range(2), "shop", waiting.pop())
        return seen

    monkeypatch.setattr(store, "subfolders", look_and_wait)
    store.write(spark.range(3), "shop", "own")
    assert {name: other.read("shop", name).count() for name in ("first", "other", "own")} == {"first": 1, "other": 2, "own": 3}


def test_a_list_never_lands_among_the_files_of_another(spark, scratch, monkeypatch):
    store, other = (TableStore(spark, f"{scratch}/wh", register=False) for _ in range(2))
    status, waiting = store._status, ["other"]

    def status_and_wait(path):
        found = status(path)
        while waiting and path.endswith("/published/000000000000"):
            other.write(spark.range(2), "shop", waiting.pop())
        return found

    monkeypatch.setattr(store, "_status", status_and_wait)
    store.write(spark.range(3), "shop", "own")
    assert (other.read("shop", "other").count(), other.read("shop", "own").count()) == (2, 3)


def test_the_catalog_shows_the_tables_of_the_root_published_last(spark, scratch):
    one, other = TableStore(spark, f"{scratch}/it's one"), TableStore(spark, f"{scratch}/other")
    one.publish({f"shop.{name}": one.stage(spark.range(n), "shop", name) for name, n in (("a", 3), ("b", 4))})
    other.write(spark.range(5).selectExpr("id", "'x' AS more"), "shop", "a")
    assert spark.table("shop.a").columns == ["id", "more"] and spark.table("shop.a").count() == 5
    assert not spark.catalog.tableExists("shop.b") and not other.exists("shop", "b")
    one.attach()
    assert (spark.table("shop.a").count(), spark.table("shop.b").count(), one.read("shop", "a").count()) == (3, 4, 3)


def test_a_query_reads_only_the_folders_that_are_published(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    for n in (10, 20, 30):
        store.write(spark.range(n), "shop", "pruned")
    scanned = spark.sql("SELECT input_file_name() AS file FROM shop.pruned").distinct().collect()
    assert len({r.file.rpartition("/")[0].rpartition("/")[2] for r in scanned}) == 1


def test_salted_lookup_equals_broadcast_lookup(spark):
    from tidewater.operators.joins import lookup_join

    hot = spark.range(0, 3000).select(F.lit(1).cast("long").alias("k"), F.col("id"))
    rest = spark.range(0, 500).select((F.col("id") % 4).alias("k"), F.col("id"))
    missing = spark.range(0, 3).select(F.lit(None).cast("long").alias("k"), F.col("id"))
    fact = hot.unionByName(rest).unionByName(missing)
    dim = spark.range(0, 3).select(F.col("id").alias("dk"), (F.col("id") * 10).alias("v"))
    broadcast = lookup_join(fact, dim, F.col("k"), "dk", "left", max_broadcast_rows=100)
    salted = lookup_join(fact, dim, F.col("k"), "dk", "left", max_broadcast_rows=1, salt_buckets=16)
    assert Counter(map(tuple, broadcast.collect())) == Counter(map(tuple, salted.collect()))
    assert salted.count() == fact.count()
