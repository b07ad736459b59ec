from __future__ import annotations

import pytest

from bankmart.errors import BankmartError
from bankmart.jobs.setup import register_tables
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import PRODUCTS, SNAPSHOTS
from tests.helpers import to_multiset, make_df, jan


def test_registered_tables_reflect_warehouse_writes_and_drop_preserves_data(
    spark, warehouse
):
    warehouse.create(PRODUCTS)
    warehouse.create(SNAPSHOTS, make_df(spark, SNAPSHOTS, [(jan(1), 1, 5, 10)]))
    assert register_tables(warehouse, "own_") == [
        "own_ds.ft_balance_f",
        "own_rd.product",
    ]
    assert spark.table("own_rd.product").isEmpty()

    warehouse.append(PRODUCTS, make_df(spark, PRODUCTS, [(1, "Auto")]))
    warehouse.replace(SNAPSHOTS, make_df(spark, SNAPSHOTS, [(jan(2), 1, 5, 20)]))
    register_tables(warehouse, "own_")
    assert to_multiset(
        spark.sql("SELECT on_date, balance_out FROM own_ds.ft_balance_f")
    ) == to_multiset([(jan(2), 20)])
    assert to_multiset(
        spark.sql("SELECT product_name FROM own_rd.product")
    ) == to_multiset([("Auto",)])

    spark.sql("DROP DATABASE own_ds CASCADE")
    assert warehouse.read(SNAPSHOTS).count() == 1


def test_rejects_table_name_registered_by_another_warehouse(spark, warehouse, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    for target in (warehouse, other_warehouse):
        target.create(PRODUCTS)
    register_tables(other_warehouse, "shared_")
    with pytest.raises(BankmartError, match="prefix"):
        register_tables(warehouse, "shared_")
