from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from bankmart.errors import BankmartError, ConstraintError
from bankmart.session import alongside, run_concurrently
from bankmart.sources import files
from bankmart.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from bankmart.sources.warehouse import Warehouse, open_tables
from bankmart.tables import PRODUCTS, SNAPSHOTS
from tests.helpers import to_multiset, make_failing_df, make_df, jan

ROWS = [(jan(1), 1, 5, 10), (jan(2), 1, 5, 20), (jan(3), 1, 5, 30)]


class FailOnPublish(Warehouse):
    """Simulate a crash after the 2018-01-01 partition is cleared but before its new rows are written."""

    def _write(self, table, df, overwrite):
        self._empty_partition(table, "on_date=2018-01-01")
        raise KeyboardInterrupt


@pytest.fixture
def filled(spark, warehouse) -> Warehouse:
    warehouse.create(SNAPSHOTS, make_df(spark, SNAPSHOTS, ROWS))
    return warehouse


def list_staging_paths(warehouse: Warehouse) -> list[Path]:
    return list(Path(warehouse.root, "staging").iterdir())


def test_replace_accepts_dataframe_derived_from_target_table(filled):
    assert (
        filled.replace(SNAPSHOTS, filled.read(SNAPSHOTS).filter("balance_out > 10"))
        == 2
    )
    assert to_multiset(filled.read(SNAPSHOTS)) == to_multiset(ROWS[1:])
    assert list_staging_paths(filled) == []


def test_failed_replace_preserves_existing_rows(filled):
    with pytest.raises(Exception, match="made-up failure"):
        filled.replace(SNAPSHOTS, make_failing_df(filled.read(SNAPSHOTS)))
    assert to_multiset(filled.read(SNAPSHOTS)) == to_multiset(ROWS)
    assert list_staging_paths(filled) == []


@pytest.mark.parametrize(
    ("write", "kept"),
    [(Warehouse.replace, []), (Warehouse.rewrite_partitions, ROWS[1:])],
)
def test_interrupted_overwrite_recovers_without_data_loss(spark, filled, write, kept):
    updated_row = (jan(1), 1, 5, 11)
    new_row = (jan(9), 1, 5, 90)
    with pytest.raises(KeyboardInterrupt):
        write(
            FailOnPublish(spark, filled.root),
            SNAPSHOTS,
            make_df(spark, SNAPSHOTS, [updated_row]),
        )
    assert to_multiset(filled.read(SNAPSHOTS)) == to_multiset([updated_row, *kept])
    filled.replace(
        SNAPSHOTS, filled.read(SNAPSHOTS).union(make_df(spark, SNAPSHOTS, [new_row]))
    )
    assert to_multiset(
        spark.read.parquet(filled.path(SNAPSHOTS)).select(SNAPSHOTS.columns)
    ) == to_multiset([updated_row, *kept, new_row])


def test_refill_replaces_all_partitions_or_preserves_them_on_failure(spark, filled):
    new_rows = [(jan(2), 2, 5, 21), (jan(9), 1, 5, 90)]
    with pytest.raises(Exception, match="made-up failure"):
        filled.refill(
            SNAPSHOTS,
            make_failing_df(make_df(spark, SNAPSHOTS, new_rows).repartition(2)),
        )
    assert to_multiset(filled.read(SNAPSHOTS)) == to_multiset(ROWS)
    assert filled.refill(SNAPSHOTS, make_df(spark, SNAPSHOTS, new_rows)) == 2
    assert to_multiset(filled.read(SNAPSHOTS)) == to_multiset(new_rows)


def test_append_ignores_uncommitted_files_from_killed_job(spark, warehouse):
    warehouse.create(PRODUCTS, make_df(spark, PRODUCTS, [(1,)]))
    orphaned_task_dir = (
        f"{warehouse.path(PRODUCTS)}/_temporary/0/task_202301010000_0001_m_000000"
    )
    make_df(spark, PRODUCTS, [(2,)]).write.parquet(orphaned_task_dir)
    warehouse.append(PRODUCTS, make_df(spark, PRODUCTS, [(3,)]))
    assert to_multiset(warehouse.read(PRODUCTS).select("product_rk")) == to_multiset(
        [(1,), (3,)]
    )


def test_read_by_date_prunes_partitions(filled):
    df = filled.read(SNAPSHOTS, [jan(2), jan(9)])
    assert to_multiset(df) == to_multiset(ROWS[1:2])
    assert all("on_date=2018-01-02" in path for path in df.inputFiles())
    assert (
        filled.read(SNAPSHOTS, [jan(9)]).isEmpty()
        and filled.read(SNAPSHOTS, []).isEmpty()
    )


def test_overlay_warehouse_does_not_modify_base(spark, filled, tmp_path):
    overlay = Warehouse(
        spark, str(tmp_path / "trial"), base=open_tables(spark, filled.root)
    )
    overlay.replace_slices(SNAPSHOTS, make_df(spark, SNAPSHOTS), [(jan(1),)])
    assert to_multiset(overlay.read(SNAPSHOTS)) == to_multiset(ROWS[1:])
    assert to_multiset(filled.read(SNAPSHOTS)) == to_multiset(ROWS)


def test_create_does_not_overwrite_unmanaged_files(warehouse):
    unmanaged_file = Path(warehouse.path(PRODUCTS), "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("kept")
    with pytest.raises(BankmartError, match="has not written"):
        warehouse.create(PRODUCTS)
    assert unmanaged_file.read_text() == "kept"


def test_create_rejects_schema_mismatch(warehouse):
    warehouse.create(PRODUCTS)
    with pytest.raises(ConstraintError):
        warehouse.create(replace(PRODUCTS, fields=PRODUCTS.fields[1:]))


def test_background_step_error_is_raised_on_context_exit(spark):
    finished = []
    with pytest.raises(ZeroDivisionError), alongside(spark, lambda: 1 / 0):
        finished.append("block")
    assert finished == ["block"]


def test_scratch_scope_cleans_up_files_from_concurrent_steps(spark):
    with scratch_scope(spark):
        (df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert df.count() == 3
    assert not any(files.exists(spark, path) for path in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(BankmartError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_checkpoint_dir(session) == "hdfs:///shared"
