"""Tests for source directories, catalog tables and snapshots."""

import pytest

from tests.compare import sorted_rows
from tests.shops import create_arrow_table, append_source_file
from tradeloom.errors import SchemaMismatchError
from tradeloom.sources.shop import open_catalog_shop, open_shop

TABLES = ["shop_order", "loyalty_ledger", "order_change"]


@pytest.mark.parametrize("odd_file", [0, 2])
def test_required_column_missing_from_one_file_raises_schema_mismatch(
    spark, tmp_path, odd_file
):
    source = tmp_path / "the source"
    for file_index in range(3):
        last_column = "" if file_index == odd_file else ", ts_pincode string"
        append_source_file(
            source,
            "shop_customer",
            create_arrow_table(
                f"id string, first_name string, phone string{last_column}", ["c"]
            ),
        )
        append_source_file(
            source,
            "distributor",
            create_arrow_table(f"id string, business_name string{last_column}", ["d"]),
        )
    shop = open_shop(spark, str(source), checked=True)
    assert shop["distributor"].count() == 3
    with pytest.raises(
        SchemaMismatchError,
        match=f"ts_pincode should be string but is missing in .*part-{odd_file}",
    ):
        shop["shop_customer"]


def test_catalog_tables_conform_to_declared_schema(spark):
    spark.sql(
        "SELECT 'Depot One' AS business_name, 7 AS rating, 'd1' AS id"
    ).write.saveAsTable("default.distributor")
    assert sorted_rows(open_catalog_shop(spark, "default")["distributor"]) == [
        ("d1", "Depot One")
    ]
