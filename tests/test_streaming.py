"""Tests that streaming output matches batch output regardless of micro-batch boundaries and restarts."""

import random
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest

from tallyhouse.errors import QualityGateError
from tallyhouse.operators import outcomes
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.plans import crosscheck, tables
from tallyhouse.plans.datasets import Snapshot, WarehouseDatasets
from tallyhouse.plans.quality.gates import audit_metadata
from tallyhouse.sources import exports
from tallyhouse.sources.delivery import Delivery
from tallyhouse.streaming import calls, landing, revenue, stock
from tallyhouse.streaming.feeds import read_feed
from tests import awkward
from tests.building import (
    get_data_file_mtimes,
    to_local_path,
    raw,
    build_raw_tables,
    write_csv,
    write_parquet,
    write_snapshot,
)
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows


def split_into_random_batches(source) -> list[list[dict]]:
    rows = awkward.build_edge_case_tables()[source]
    random.Random(2).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def delete_last_commit(warehouse) -> None:
    """Simulate a crash between writing the last batch and committing it, so the batch is replayed on restart."""
    (commits_dir,) = to_local_path(warehouse.root).glob("*/*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def feed(spark, feed_dir, source, warehouse, start_query) -> None:
    """Stream three input files, restarting the query after each and replaying one batch."""
    for batch_index, rows in enumerate(split_into_random_batches(source)):
        write_parquet(feed_dir / f"{batch_index}.parquet", source, rows)
        start_query(read_feed(spark, str(feed_dir), source)).awaitTermination()
        if batch_index == 1:
            delete_last_commit(warehouse)
            start_query(read_feed(spark, str(feed_dir), source)).awaitTermination()


def test_each_file_is_ingested_exactly_once(spark, tmp_path, warehouse):
    source = exports.ORDER_ITEMS
    delivery = Delivery(spark, str(tmp_path / "drop"))
    for batch_index, rows in enumerate(split_into_random_batches(source)):
        write_csv(tmp_path / f"drop/erp/{source.name}/{batch_index}.csv", source, rows)
        landing.start_landing(delivery, source, warehouse).awaitTermination()
    delete_last_commit(warehouse)
    data_file = next(iter(get_data_file_mtimes(warehouse)))
    shutil.copy(data_file, data_file.with_name("part-of-a-lost-task.parquet"))
    landing.start_landing(delivery, source, warehouse).awaitTermination()

    landed = landing.read_reconciled_rows(delivery, source, warehouse)
    assert collect_sorted_rows(landed, *source.columns) == collect_sorted_rows(
        raw(spark, source, *awkward.build_edge_case_tables()[source])
    )
    assert landed.select("source_file").distinct().count() == 3
    write_csv(tmp_path / f"drop/erp/{source.name}/0.csv", source, [])
    with pytest.raises(QualityGateError, match="file_rows=1200, landed_rows=1800"):
        landing.read_reconciled_rows(delivery, source, warehouse)


def test_latest_outcomes_and_progress_reflect_feed_and_queue_changes(
    spark, tmp_path, awkward_dir, warehouse
):
    def make_queue(customer_ids):
        return create_local_dataframe(
            spark,
            [(str(n), [None, "Ana", "Bo"][n % 3]) for n in customer_ids],
            "customer_id STRING, seller STRING",
        )

    current_queue = make_queue(range(40))
    next_queue = make_queue(range(30, 120))
    feed_dir = tmp_path / "feed"
    outcomes_df = Snapshot(spark, awkward_dir).outcomes
    feed(
        spark,
        feed_dir,
        exports.CALL_OUTCOMES,
        warehouse,
        lambda stream_df: calls.start_latest_outcome(
            stream_df, warehouse, lambda: current_queue
        ),
    )
    assert_matches_sql(
        calls.LATEST_OUTCOME.read(warehouse),
        crosscheck.load_statement("latest_outcome"),
        awkward_dir,
    )
    assert collect_sorted_rows(
        warehouse.read(tables.OUTCOME_PROGRESS)
    ) == collect_sorted_rows(
        outcomes.summarise_seller_progress(current_queue, outcomes_df)
    )

    calls.start_latest_outcome(
        read_feed(spark, str(feed_dir), exports.CALL_OUTCOMES),
        warehouse,
        lambda: next_queue,
    ).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(tables.OUTCOME_PROGRESS)
    ) == collect_sorted_rows(
        outcomes.summarise_seller_progress(next_queue, outcomes_df)
    )


def test_keeps_latest_stock_count_despite_late_arriving_data(
    spark, tmp_path, awkward_dir, warehouse
):
    feed(
        spark,
        tmp_path / "feed",
        exports.STOCK,
        warehouse,
        lambda stream_df: stock.start_latest_stock(stream_df, warehouse),
    )
    for df in (
        stock.CURRENT_STOCK.read(warehouse),
        warehouse.read(tables.CURRENT_STOCK),
    ):
        assert_matches_sql(df, crosscheck.load_statement("latest_stock"), awkward_dir)


def count_rows_written(warehouse, action) -> int:
    mtimes_before = get_data_file_mtimes(warehouse)
    action()
    return sum(
        pq.read_metadata(path).num_rows
        for path in get_data_file_mtimes(warehouse).keys() - mtimes_before.keys()
    )


def test_upsert_writes_incrementally_without_rewriting_table(spark, warehouse):
    def make_outcomes(status: str, first_id: int, num_rows: int):
        column_exprs = (
            "id AS customer_id",
            f"'{status}' AS status",
            "'' AS note",
            "timestamp_seconds(0) AS recorded_at",
        )
        return spark.range(first_id, first_id + num_rows).selectExpr(*column_exprs)

    target_table = calls.LATEST_OUTCOME
    target_table.create_if_absent(
        warehouse, make_outcomes("thinking", 0, 0), outcomes.LATEST_OUTCOME_ORDERING
    )
    batches = [
        make_outcomes("thinking", 0, 100_000),
        *(make_outcomes("sold", 20 * n, 30) for n in range(6)),
        make_outcomes("sold", 0, 0),
    ]
    rows_written = [
        count_rows_written(warehouse, partial(target_table.upsert, warehouse, batch))
        for batch in batches
    ]
    assert rows_written == [100_000, 30, 50, 70, 30, 110, 30, 0]
    for df in (target_table.read(warehouse), warehouse.read(tables.LATEST_OUTCOME)):
        assert dict(collect_sorted_rows(df.groupBy("status").count())) == {
            "sold": 130,
            "thinking": 99_870,
        }
    assert collect_sorted_rows(audit_metadata(warehouse), "object_name", "passed") == [
        ("latest_outcome", True)
    ]


def test_booked_orders_are_rebuilt_only_when_sources_change(spark, tmp_path, warehouse):
    def store_orders(num_orders: int) -> None:
        snapshot = Snapshot(
            spark,
            write_snapshot(
                tmp_path / str(num_orders), build_raw_tables(*[{}] * num_orders)
            ),
        )
        warehouse.replace(tables.CLEAN_ORDERS, snapshot.orders)
        warehouse.replace(tables.CLEAN_CUSTOMERS, snapshot.customers)

    store_orders(1)
    orders = revenue.BookedOrders(WarehouseDatasets(warehouse))
    assert orders.current() is orders.current()
    assert "In(id_range, [0,7])" in get_physical_plan(
        orders.current().filter("id_range IN (0, 7)"), "formatted"
    )
    store_orders(2)
    assert orders.current().count() == 2
