"""Tests that jobs shuffle order lines as rarely as possible and with only the required columns."""

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.ingest.cleaning import clean_order_items
from tests.comparing import get_shuffled_columns


def test_order_lines_are_cleaned_without_shuffle(spark, awkward_dir, written_plans):
    clean_order_items(spark, awkward_dir)
    assert len(written_plans) == 1 and not any(
        "item_id" in columns for columns in get_shuffled_columns(written_plans)
    )
