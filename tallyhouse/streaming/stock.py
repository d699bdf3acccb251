"""Streaming job that maintains current stock from weekly counts, recounts and late-arriving counts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators import cleaning
from tallyhouse.operators.suggestions import LATEST_STOCK_ORDERING, latest_stock
from tallyhouse.plans import tables
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.current import MergeOnReadTable
from tallyhouse.streaming.feeds import start

CURRENT_STOCK = MergeOnReadTable(tables.CURRENT_STOCK, "sku", latest_stock)


def start_latest_stock(
    raw_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Cast incoming stock counts to typed columns and upsert the latest count for each SKU."""
    stock_df = cleaning.stock(raw_df)
    CURRENT_STOCK.create_if_absent(warehouse, stock_df, LATEST_STOCK_ORDERING)
    return start(
        stock_df,
        warehouse,
        tables.CURRENT_STOCK,
        lambda df, _: CURRENT_STOCK.upsert(warehouse, df),
        trigger_interval,
    )
