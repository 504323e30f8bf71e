import os

from cairn.plans.columns import check_expected_columns, check_expected_columns_job


def test_missing_and_added_columns_are_reported(spark):
    table = spark.createDataFrame([(1, None), (2, "")], "StoreId long, Note string")
    got = {tuple(r) for r in check_expected_columns(table, "t", ["store_id", "id"]).collect()}
    assert got == {("t", "store_id", "present", 2), ("t", "id", "missing", 0), ("t", "note", "unexpected", 1)}
    assert {r.filled_rows for r in check_expected_columns(table.limit(0), "t", ["id"]).collect()} == {0}


def test_each_purchase_channel_lacks_its_own_columns(spark, data_root):
    got = check_expected_columns_job(spark, os.path.join(data_root, "odd")).where("status <> 'present'").collect()
    assert {(r.table_name, r.column_name) for r in got} == {
        ("store_purchases", "vendor_id"), ("web_purchases", "vendor_id"), ("web_purchases", "store_id"),
        ("vendor_purchases", "store_id"), ("vendor_purchases", "climber_id")}
