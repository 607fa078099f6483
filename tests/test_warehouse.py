import random
import time

import pytest

from debtdrift.errors import RejectedInputError, WarehouseBusyError
from debtdrift.jobs.runs import single_run, run_with_retries
from debtdrift.sources import warehouse as storage
from debtdrift.sources.settings import create_literal_df
from debtdrift.sources.warehouse import Warehouse


def create_key_value_df(spark, data: dict):
    return create_literal_df(spark, data.items(), "key bigint, value string")


def read_committed_table(warehouse: Warehouse, table_name: str = "t") -> dict:
    """Return the table's committed rows as a dict, read through a new Warehouse instance."""
    return dict(Warehouse(warehouse.spark, warehouse.root).read(table_name).collect())


def test_upserts_and_deletes_match_dict_semantics(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_WAITING_BATCHES", 2)
    monkeypatch.setattr(storage, "MAX_WAITING_SHARE", 100)
    rng = random.Random(3)
    expected = dict.fromkeys(range(8), "first")
    base_files = set(
        warehouse.replace("t", create_key_value_df(spark, expected)).inputFiles()
    )
    for step in range(5):
        deleted_key, *upsert_keys = rng.sample(range(12), 5)
        batch = {key: rng.choice((None, f"step {step}")) for key in upsert_keys}
        warehouse.upsert(
            "t",
            create_key_value_df(spark, batch),
            ["key"],
            deletes=create_key_value_df(spark, {deleted_key: None}),
        )
        expected = {
            key: value
            for key, value in (expected | batch).items()
            if key != deleted_key
        }
        assert sorted(warehouse.read("t").collect()) == sorted(expected.items())
    assert base_files < set(warehouse.read("t").inputFiles())

    warehouse.compact("t")
    assert read_committed_table(warehouse) == expected
    active_files = warehouse.read("t").inputFiles()
    assert warehouse.unused_folders()
    assert not any(
        folder in path for folder in warehouse.unused_folders() for path in active_files
    )


def test_large_upsert_rewrites_table(spark, warehouse):
    warehouse.replace("t", create_key_value_df(spark, {0: "old", 1: "old"}))
    batch = dict.fromkeys(range(1, 500), "new")
    warehouse.upsert("t", create_key_value_df(spark, batch), ["key"])
    assert read_committed_table(warehouse) == {0: "old"} | batch
    assert (
        len({path.rpartition("/")[0] for path in warehouse.read("t").inputFiles()}) == 1
    )


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace("t", create_key_value_df(spark, {1: "old"}))
    failing = spark.range(8).selectExpr(
        "id as key", "if(id = 7, raise_error('lost'), 'new') value"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace("t", failing)
    assert read_committed_table(warehouse) == {1: "old"}


def test_transaction_is_atomic_and_isolated(spark, warehouse):
    snapshot_df = warehouse.replace("t", create_key_value_df(spark, {1: "old"}))
    with pytest.raises(KeyboardInterrupt), warehouse.transaction():
        warehouse.replace("u", create_key_value_df(spark, {1: "lost"}))
        raise KeyboardInterrupt
    assert warehouse.names() == ["t"]

    with warehouse.transaction():
        warehouse.replace("t", create_key_value_df(spark, {2: "new"}))
        warehouse.replace("u", warehouse.read("t"))
        assert read_committed_table(warehouse) == {1: "old"}
    assert (
        read_committed_table(warehouse)
        == read_committed_table(warehouse, "u")
        == {2: "new"}
    )
    assert dict(snapshot_df.collect()) == {1: "old"}


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, warehouse):
    Warehouse(spark, warehouse.root).replace(
        "t", create_key_value_df(spark, {1: "theirs"})
    )
    with pytest.raises(WarehouseBusyError):
        warehouse.replace("t", create_key_value_df(spark, {1: "mine"}))
    assert read_committed_table(warehouse) == {1: "theirs"}


def test_run_lease_is_exclusive_and_released_on_exit(spark, warehouse):
    other = Warehouse(spark, warehouse.root)
    with single_run(warehouse, 3), pytest.raises(WarehouseBusyError), single_run(
        other, 30
    ):
        pass
    start_time = time.monotonic()
    with single_run(other, 60):
        assert time.monotonic() - start_time < 30


def test_lease_expires_after_run_is_killed(warehouse):
    warehouse.files.write_text(f"{warehouse.root}/runs/1", "killed")
    with single_run(warehouse, lease_seconds=0.5):
        assert warehouse.files.exists(f"{warehouse.root}/runs/2")


@pytest.mark.parametrize(
    ("failure", "attempts"), [(OSError, 3), (RejectedInputError, 1)]
)
def test_retries_only_transient_failures(failure, attempts):
    calls = []

    def failing_task():
        calls.append(None)
        raise failure

    with pytest.raises(failure):
        run_with_retries("task", failing_task, delay_seconds=0)
    assert len(calls) == attempts
