"""Tests for writing, replacing and reopening warehouse tables, and for scratch storage."""

from contextlib import suppress
from functools import partial
from itertools import count
from unittest.mock import patch

import pytest

from tallyhouse.errors import QualityGateError
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.plans.quality.gates import audit_metadata
from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.files import Folder, Journal
from tallyhouse.sources.warehouse import Table, Warehouse
from tests.building import (
    SimulatedClusterError,
    get_data_file_mtimes,
    clear_catalog,
    outage_before_publishing,
)
from tests.comparing import collect_sorted_rows

PLAIN_TABLE = Table("business", "plain", "It's a \\ table.", {"n": "A number."})
PARTITIONED_TABLE = Table("business", "parted", "By part.", partition_by=("part",))
DOUBLED_TABLE = Table(
    "business", "doubled", "Twice as much.", {"twice": "Two times n."}
)


def make_partition_rows(spark, *rows):
    return create_local_dataframe(spark, rows, "part INT, n INT")


def test_replace_allows_schema_change_without_affecting_existing_readers(
    spark, warehouse
):
    first = warehouse.replace(PLAIN_TABLE, spark.sql("SELECT 1 AS n"))
    second = warehouse.replace(PLAIN_TABLE, spark.sql("SELECT 2 AS n"))
    third = warehouse.replace(
        PLAIN_TABLE, spark.sql("SELECT 'x' AS `odd, name`, array('y') AS n")
    )
    assert (
        collect_sorted_rows(first),
        collect_sorted_rows(second),
        collect_sorted_rows(third),
    ) == ([(1,)], [(2,)], [("x", ["y"])])
    assert len(warehouse.superseded_folders(PLAIN_TABLE)) == 2


@pytest.mark.parametrize(
    "table", [PLAIN_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_failed_replace_preserves_existing_table(spark, warehouse, table):
    warehouse.replace(table, make_partition_rows(spark, (1, 1)))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(
            table,
            spark.range(9).selectExpr(
                "1 AS part", "IF(id = 8, raise_error('made-up failure'), 2) n"
            ),
        )
    with outage_before_publishing(warehouse, table), pytest.raises(
        SimulatedClusterError
    ):
        warehouse.replace(table, make_partition_rows(spark, (1, 3)))
    assert collect_sorted_rows(warehouse.read(table)) == [(1, 1)]
    assert warehouse.superseded_folders(table) == []


def test_replace_is_atomic_when_any_catalog_statement_fails(spark, warehouse):
    old_rows = [(1, 10), (2, 20), (None, 30)]
    new_rows = [(2, 21), (3, 31)]
    original_sql = spark.sql
    table_states = []
    for fail_at in range(14):
        warehouse.replace(PARTITIONED_TABLE, make_partition_rows(spark, *old_rows))
        statement_counter = count()

        def run_sql_until_failure(statement):
            if next(statement_counter) >= fail_at:
                raise SimulatedClusterError(statement)
            return original_sql(statement)

        with patch.object(spark, "sql", run_sql_until_failure), suppress(
            SimulatedClusterError
        ):
            warehouse.replace(PARTITIONED_TABLE, make_partition_rows(spark, *new_rows))
        table_states.append(
            collect_sorted_rows(
                spark.table(warehouse.qualified(PARTITIONED_TABLE)), "part", "n"
            )
        )
    commit_index = table_states.index(new_rows)
    assert commit_index > 0 and table_states == [old_rows] * commit_index + [
        new_rows
    ] * (len(table_states) - commit_index)


def test_partitions_can_be_replaced_added_and_emptied(spark, warehouse):
    warehouse.replace(
        PARTITIONED_TABLE,
        make_partition_rows(spark, (1, 10), (2, 20), (3, 30), (None, 40)),
    )
    mtimes_before = get_data_file_mtimes(warehouse)
    warehouse.replace_partitions(
        PARTITIONED_TABLE,
        make_partition_rows(spark, (None, 41), (4, 50)),
        [[None], [2], [4]],
    )
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [
        (1, 10),
        (3, 30),
        (4, 50),
        (None, 41),
    ]
    assert (
        get_data_file_mtimes(warehouse).items() > mtimes_before.items()
        and len(get_data_file_mtimes(warehouse)) == len(mtimes_before) + 2
    )
    assert warehouse.superseded_folders(PARTITIONED_TABLE) == []
    with pytest.raises(ValueError, match="outside the partitions"):
        warehouse.replace_partitions(
            PARTITIONED_TABLE, make_partition_rows(spark, (1, 0)), [[3]]
        )


def test_append_adds_new_columns_but_rejects_type_changes(spark, warehouse):
    warehouse.append(PLAIN_TABLE, spark.sql("SELECT 1 AS n"))
    warehouse.append(PLAIN_TABLE, spark.sql("SELECT 'new' AS remark, 2 AS n"))
    warehouse.append(PLAIN_TABLE, spark.sql("SELECT 'only' AS remark"))
    with pytest.raises(ValueError, match="other types"):
        warehouse.append(PLAIN_TABLE, spark.sql("SELECT 'three' AS n"))
    assert collect_sorted_rows(warehouse.read(PLAIN_TABLE)) == [
        (1, None),
        (2, "new"),
        (None, "only"),
    ]


def test_warehouse_reopens_from_path_with_special_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="for a pattern"):
        Warehouse.open(spark, str(tmp_path / "copy [1]"))
    root = str(tmp_path / "o'clock 100% é")
    warehouse = Warehouse.open(spark, root, "reopened")
    warehouse.replace(PARTITIONED_TABLE, make_partition_rows(spark, (1, 1), (None, 2)))
    warehouse.replace_partitions(
        PARTITIONED_TABLE, make_partition_rows(spark, (1, 3)), [[1]]
    )
    warehouse.replace(
        PLAIN_TABLE, spark.sql("SELECT 1 AS n"), audit=lambda df: df.count()
    )
    warehouse.replace_view(
        DOUBLED_TABLE,
        f"SELECT 2 * n AS twice FROM {warehouse.qualified(PARTITIONED_TABLE)}",
    )
    clear_catalog(warehouse)
    reopened = Warehouse.open(spark, root, "reopened")
    assert (
        collect_sorted_rows(reopened.read(DOUBLED_TABLE)),
        collect_sorted_rows(reopened.read(PLAIN_TABLE)),
    ) == ([(4,), (6,)], [(1,)])
    assert (
        spark.catalog.getTable(reopened.qualified(PLAIN_TABLE)).description
        == PLAIN_TABLE.description
    )


def test_long_running_session_reads_tables_published_by_another_session(
    spark, warehouse
):
    """Simulate a second session by opening the same root under another name, which has its own catalog entries."""
    other_warehouse = Warehouse.open(
        spark, warehouse.root, f"{warehouse.name}_elsewhere"
    )
    with pytest.raises(LookupError, match="business.plain has not been stored"):
        other_warehouse.read(PLAIN_TABLE)
    for table in (PLAIN_TABLE, PARTITIONED_TABLE):
        for row in ((1, 1), (2, 2)):
            warehouse.replace(table, make_partition_rows(spark, row))
            read_results = run_concurrently(
                spark, [partial(other_warehouse.read, table)] * 6
            )
            assert [collect_sorted_rows(df) for df in read_results] == [[row]] * 6
    assert other_warehouse.replace(
        PLAIN_TABLE, make_partition_rows(spark).select("n", "part")
    ).columns == ["n", "part"]


def test_two_warehouses_cannot_share_a_name(spark, warehouse, tmp_path):
    warehouse.replace(PLAIN_TABLE, spark.sql("SELECT 1 AS n"))
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse.open(spark, str(tmp_path / "other"), warehouse.name).replace(
            PLAIN_TABLE, spark.sql("SELECT 2 AS n")
        )
    assert collect_sorted_rows(warehouse.read(PLAIN_TABLE)) == [(1,)]


def test_managed_table_is_never_dropped(spark, warehouse):
    warehouse.create_schema("business")
    spark.sql(
        f"CREATE TABLE {warehouse.qualified(PLAIN_TABLE)} USING parquet AS SELECT 1 AS n"
    )
    mtimes_before = get_data_file_mtimes(warehouse)
    with pytest.raises(ValueError, match="not published by"):
        warehouse.replace(PLAIN_TABLE, spark.sql("SELECT 2 AS n"))
    assert get_data_file_mtimes(warehouse).items() >= mtimes_before.items()


def test_metadata_audit_reports_missing_descriptions(spark, warehouse):
    warehouse.replace(PLAIN_TABLE, make_partition_rows(spark, (1, 1)))
    warehouse.replace(
        Table("business", "blank", " ", {"n": " "}), make_partition_rows(spark)
    )
    warehouse.replace_view(
        DOUBLED_TABLE,
        f"SELECT part, 2 * n AS twice, n + 1 AS next FROM {warehouse.qualified(PLAIN_TABLE)}",
    )
    report = [
        (*row[:5], float(row[5]), row[6])
        for row in collect_sorted_rows(audit_metadata(warehouse))
    ]
    assert report == [
        ("blank", "table", False, 2, 0, 0.0, False),
        ("doubled", "view", True, 3, 1, 0.33, False),
        ("plain", "table", True, 2, 1, 0.5, True),
    ]
    with pytest.raises(
        QualityGateError,
        match=r"object_name=blank.*object_name=doubled.*\['next', 'part'\]",
    ):
        audit_metadata(warehouse, enforce=True)


def test_journal_is_append_only(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    assert [journal.append({"n": n}) for n in range(11)] == list(range(1, 12))
    assert (journal.latest(), journal.read(2)) == ({"n": 10}, {"n": 1})
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_text(Journal.file_name(2), "{}")


def test_scratch_storage_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in scratch.new_scratch_path(spark, "anything")
    assert all(
        checkpoint_dir in path for path in scratch.staged(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)
