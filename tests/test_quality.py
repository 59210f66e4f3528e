"""Quarantine reasons, de-duplication and CSV loading on made-up rows."""

from __future__ import annotations

import os

from bazaarlens.sources import quality
from bazaarlens.sources.tables import read_raw_csv
from fixture_tables import frame


def test_first_failed_check_is_the_reason(spark, scratch_dir):
    lines = frame(
        spark, "purchase_lines", ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"],
        [
            ("o1", 1, "p1", "s1", 10.0, 1.0),      # clean
            ("o1", 1, "p1", "s1", 10.0, 1.0),      # clean copy
            ("o1", 2, None, None, None, None),     # null_product first
            ("o1", 3, "p1", None, 10.0, 1.0),      # null_seller
            ("o1", 4, "p1", "s1", None, None),     # null_price
            ("o1", 5, "p1", "s1", 10.0, None),     # null_freight
            ("o1", 6, "p1", "s1", -1.0, 1.0),      # negative_amount
            ("o9", 1, "p9", "s9", 10.0, 0.0),      # unknown_order before product and seller
            ("o1", 7, "p9", "s9", 10.0, 0.0),      # unknown_product
            ("o1", 8, "p1", "s9", 10.0, 0.0),      # unknown_seller
            ("o1", 9, "P1", "s1", 10.0, 0.0),      # ids compare exactly
        ],
    )
    purchases = frame(spark, "purchases", ["order_id"], [("o1",), ("o1",)])
    catalog = frame(spark, "catalog", ["product_id"], [("p1",)])
    merchants = frame(spark, "merchants", ["seller_id"], [("s1",)])
    clean_path, bad_path = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "bad")
    bad = quality.quarantine_invalid_lines(lines, purchases, catalog, merchants, clean_path, bad_path)
    reasons = sorted((r.order_item_id, r.reason) for r in bad.collect())
    assert reasons == [
        (1, "unknown_order"), (2, "null_product"), (3, "null_seller"), (4, "null_price"),
        (5, "null_freight"), (6, "negative_amount"), (7, "unknown_product"),
        (8, "unknown_seller"), (9, "unknown_product"),
    ]
    clean = spark.read.parquet(clean_path)
    assert clean.count() == 2 and clean.columns == lines.columns
    assert clean.count() + bad.count() == lines.count()


def test_dedupe_keeps_near_copies(spark, scratch_dir):
    from bazaarlens.sources.tables import Marketplace

    buyers = frame(
        spark, "buyers", ["customer_id", "customer_city"],
        [("c1", "Sao Paulo"), ("c1", "Sao Paulo"), ("c1", "sao paulo"), ("c2", None), ("c2", None)],
    )
    empty = {n: frame(spark, n, [], []) for n in ["geo_points", "purchases", "purchase_lines", "catalog", "merchants", "category_names"]}
    counts = {r.table_name: (r.rows_in, r.rows_out) for r in quality.dedupe_tables(Marketplace(buyers=buyers, **empty), scratch_dir).collect()}
    assert counts["buyers"] == (5, 3)
    assert counts["catalog"] == (0, 0)


def test_drop_incomplete_rows_subset(spark):
    df = frame(spark, "purchase_lines", ["order_id", "price", "freight_value"], [("o1", 0.0, 0.0), ("o2", None, 1.0), ("o3", 1.0, None)])
    assert quality.drop_incomplete_rows(df, ["price"]).count() == 2
    assert quality.drop_incomplete_rows(df.select("order_id", "price", "freight_value")).count() == 1


def test_raw_csv_keeps_text_and_infers_zip_as_integer(spark, scratch_dir):
    # Made-up merchant rows with commas, quotes, outer spaces and a NULL state.
    rows = [("s1", "01234", " alfa, centro ", "SP"), ("s2", "20000", 'beta "b"', None)]
    df = spark.createDataFrame(rows, "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    path = os.path.join(scratch_dir, "m.csv")
    (df.write.option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_raw_csv(spark, path)
    assert dict(back.dtypes)["seller_zip_code_prefix"] == "int"
    got = {r.seller_id: r for r in back.collect()}
    assert got["s1"].seller_zip_code_prefix == 1234 and got["s1"].seller_city == " alfa, centro "
    assert got["s2"].seller_city == 'beta "b"' and got["s2"].seller_state is None


def test_validation_counts_every_check(spark):
    from bazaarlens.sources.tables import Marketplace

    t = Marketplace(
        buyers=frame(spark, "buyers", ["customer_id"], [("c1",), ("c1",)]),
        geo_points=frame(spark, "geo_points", ["geolocation_zip_code_prefix"], [("01000",)]),
        purchases=frame(spark, "purchases", ["order_id", "customer_id", "order_status"],
                        [("o1", "c1", "delivered"), ("o2", "c9", "Delivered"), (None, "c1", None)]),
        purchase_lines=frame(spark, "purchase_lines", ["order_id", "product_id", "seller_id", "price"],
                             [("o1", "p1", "s1", 1.0), ("o7", "p7", "s7", None)]),
        catalog=frame(spark, "catalog", ["product_id"], [("p1",)]),
        merchants=frame(spark, "merchants", ["seller_id"], [("s1",)]),
        category_names=frame(spark, "category_names", [], []),
    )
    got = {(r.table_name, r.check_name): r.violations for r in quality.raw_table_validation(t).collect()}
    assert got[("buyers", "repeated_rows")] == 1
    assert got[("purchases", "null_key")] == 1
    assert got[("purchases", "bad_status")] == 2
    assert got[("purchases", "unknown_customer")] == 1
    assert got[("purchase_lines", "unknown_order")] == 1
    assert got[("purchase_lines", "unknown_product")] == 1
    assert got[("purchase_lines", "unknown_seller")] == 1
    assert got[("purchase_lines", "null_price")] == 1
    assert got[("purchase_lines", "null_freight")] == 2
    assert got[("category_names", "rows")] == 0
    assert len(got) == 7 * 3 + 2 + 5


def test_raw_csv_multi_line_values(spark, scratch_dir):
    # Made-up rows; one quoted value holds a line break.
    rows = [("s1", "01234", "alfa\nbloco 2", "SP"), ("s2", "20000", "beta", "RJ")]
    df = spark.createDataFrame(rows, "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    path = os.path.join(scratch_dir, "m.csv")
    df.write.option("header", True).option("escape", '"').csv(path)
    back = {r.seller_id: r.seller_city for r in read_raw_csv(spark, path, multi_line=True).collect()}
    assert back == {"s1": "alfa\nbloco 2", "s2": "beta"}


def test_csv_with_declared_types_round_trips_every_table(spark, scratch_dir):
    from bazaarlens.schema import RAW_TABLES
    from bazaarlens.sources.tables import read_csv_table, read_table
    from conftest import data_root

    folder = os.path.join(data_root(), "odd")
    for name in RAW_TABLES:
        table = read_table(spark, folder, name)
        path = os.path.join(scratch_dir, f"{name}.csv")
        (table.write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
        back = read_csv_table(spark, path, name)
        assert back.schema == table.schema
        assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0, name
