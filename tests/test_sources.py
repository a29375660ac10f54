"""Source readers and sinks: CSV quoting, declared schemas, the catalogue, stored tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from leadtime.sources import store
from leadtime.sources.schemas import SOURCE_SCHEMAS
from leadtime.sources.tables import load_source_catalog, read_csv


def _tmp(scratch_root):
    return tempfile.mkdtemp(prefix="csv-", dir=os.path.dirname(scratch_root))


def test_csv_keeps_multiline_quoted_text_and_drops_leading_zeros(spark, scratch_root):
    folder = _tmp(scratch_root)
    path = os.path.join(folder, "sellers.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up seller rows for the test, one with a quoted line break and quotes.
        f.write('seller_id,seller_zip_code_prefix,seller_city,seller_state\n')
        f.write('a1,01037,"sao ""paulo""\nnorte",SP\n')
        f.write('b2,9350,campinas ,SP\n')
    df = read_csv(spark, path, SOURCE_SCHEMAS["sellers"])
    rows = sorted(df.collect(), key=lambda r: r.seller_id)
    assert len(rows) == 2
    assert rows[0].seller_zip_code_prefix == 1037
    assert rows[0].seller_city == 'sao "paulo"\nnorte'
    assert rows[1].seller_city == "campinas "


def test_csv_round_trip_is_lossless(spark, scratch_root):
    # Made-up rows with awkward text for the round trip.
    df = spark.createDataFrame(
        [(1, 'quote " and, comma', 0.1 + 0.2, None), (2, "line\nbreak", -1e-300, "x")],
        "id int, text string, v double, s string")
    table_dir = os.path.join(_tmp(scratch_root), "t")
    back = store.write_table(df, table_dir, fmt="csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert sorted(map(tuple, store.read_table(spark, table_dir, "csv", df.schema).collect())) == \
        sorted(map(tuple, df.collect()))


def test_csv_date_window(spark, scratch_root):
    folder = _tmp(scratch_root)
    path = os.path.join(folder, "o.csv")
    with open(path, "w") as f:
        f.write("order_id,t\n1,2017-07-30 00:00:00\n2,2017-07-29 23:59:59\n3,\n4,2017-01-31 23:00:00\n")
    df = read_csv(spark, path, "order_id int, t string", "t", "2017-02-01", "2017-07-30")
    assert sorted(r.order_id for r in df.collect()) == [2, 3]


def test_catalog_registers_views(spark, sf001):
    cat = {r.table_name: r for r in load_source_catalog(spark, sf001).collect()}
    assert set(cat) == set(SOURCE_SCHEMAS)
    assert cat["shop_orders"].column_count == 8
    assert spark.table("shop_orders").count() == cat["shop_orders"].row_count
    every = {r.table_name for r in load_source_catalog(spark, sf001, tables=None).collect()}
    assert set(SOURCE_SCHEMAS) < every


def test_stored_table_versions(spark, scratch_root):
    table_dir = os.path.join(_tmp(scratch_root), "v")
    assert store.read_table(spark, table_dir) is None
    store.write_table(spark.range(3), table_dir)
    store.write_table(spark.range(5), table_dir)
    assert store.read_table(spark, table_dir).count() == 5
    built = store.read_or_build(spark, table_dir, lambda: spark.range(7))
    assert built.count() == 5
    assert store.read_or_build(spark, table_dir, lambda: spark.range(7), overwrite=True).count() == 7
    assert store.read_table(spark, table_dir).agg(F.max("id")).first()[0] == 6


def test_unfinished_version_is_ignored(spark, scratch_root):
    table_dir = os.path.join(_tmp(scratch_root), "u")
    store.write_table(spark.range(4), table_dir)
    # A later write that died before its commit: data files but no success marker.
    broken = os.path.join(table_dir, "versions", "99991231T235959.999999-deadbeef")
    spark.range(9).write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert store.read_table(spark, table_dir).count() == 4


def test_csv_catalog_strips_prefix_and_suffix(spark, scratch_root):
    folder = _tmp(scratch_root)
    # Made-up exports for the test: one known table and one unknown file.
    with open(os.path.join(folder, "shop_sellers_dataset.csv"), "w") as f:
        f.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01037,campinas,SP\n")
    with open(os.path.join(folder, "shop_extras_dataset.csv"), "w") as f:
        f.write("k,v\na,1\nb,2\n")
    cat = {r.table_name: r for r in load_source_catalog(
        spark, folder, tables=None, prefix="shop_", suffix="_dataset.csv").collect()}
    assert set(cat) == {"sellers", "extras"}
    assert (cat["sellers"].row_count, cat["extras"].row_count) == (1, 2)
    assert spark.table("sellers").first().seller_zip_code_prefix == 1037
    assert dict(spark.table("extras").dtypes)["v"] == "int"


def test_jobs_read_csv_exports_like_parquet(spark, sf01, scratch_root):
    import pyarrow.csv as pacsv
    import pyarrow.parquet as pq

    from conftest import assert_same_rows
    from leadtime.plans import explore, prepare

    folder = _tmp(scratch_root)
    for table in ("shop_orders", "order_items", "sellers", "shop_customers", "geolocation"):
        pacsv.write_csv(pq.read_table(f"{sf01}/{table}.parquet"), os.path.join(folder, f"{table}.csv"))
    assert_same_rows(prepare.build_delivery_dataset(spark, folder),
                     [tuple(r) for r in prepare.build_delivery_dataset(spark, sf01).collect()])
    assert_same_rows(explore.build_exploration_dataset(spark, folder),
                     [tuple(r) for r in explore.build_exploration_dataset(spark, sf01).collect()])
