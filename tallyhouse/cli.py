"""Run the jobs against a warehouse."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import QualityGateError, RefreshStageError
from tallyhouse.operators.measures import Ranking, rank, summarise
from tallyhouse.plans import tables
from tallyhouse.plans.business.late_orders import merge_late_orders
from tallyhouse.plans.calls import reports
from tallyhouse.plans.calls.lookups import briefing
from tallyhouse.plans.calls.store import load_posts
from tallyhouse.plans.datasets import WarehouseDatasets
from tallyhouse.plans.model.training import read_history, scorecard
from tallyhouse.plans.refresh import GATES, STAGES, inventory, refresh, superseded
from tallyhouse.session import build_session
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources import exports
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.model_store import ModelStore
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import calls, landing, revenue, stock
from tallyhouse.streaming.feeds import read_feed

logger = logging.getLogger("tallyhouse")

REPORTS = {
    "inventory": inventory,
    "superseded": superseded,
    "kpis": reports.kpis,
    "progress": reports.progress,
    "sellers": reports.sellers,
    "at-risk": reports.at_risk,
    "scorecard": scorecard,
    "metrics": read_history,
}
STREAMS = ("order-items", "call-posts", "call-outcomes", "stock", "revenue")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a quality gate or stage fails, and 2 for invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = options.run(
            Warehouse.open(build_session(), options.warehouse, options.name), options
        )
    except (QualityGateError, RefreshStageError) as exc:
        logger.error(
            "%s", exc, exc_info=not isinstance(exc.__cause__ or exc, QualityGateError)
        )
        return 1
    except (LookupError, ValueError) as input_error:
        logger.error("%s", input_error)
        return 2
    if result is not None and options.out:
        result.write.parquet(options.out)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0


def _run_refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    settings = Settings(
        **{
            field.name: getattr(options, field.name)
            for field in fields(Settings)
            if field.name in options
        }
    )
    refresh(
        options.delivery,
        warehouse,
        settings,
        stages=options.stages,
        enforced=options.enforce_only,
    )


def _load_posts(warehouse: Warehouse, options: argparse.Namespace) -> None:
    load_posts(
        warehouse,
        warehouse.spark.read.schema(exports.CALL_POSTS.schema).parquet(options.path),
    )


def _query_measures(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    filters = {dimension: values for dimension, *values in options.where}
    fact_df = warehouse.read(tables.SALES_FACT)
    if not (options.order or options.top):
        return summarise(fact_df, options.measures, options.by, filters)
    if len(options.by) != 1:
        raise ValueError("a ranking needs exactly one dimension")
    ranking = Ranking(
        options.by[0],
        options.measures[0],
        options.order != "ascending",
        options.top,
        filters,
    )
    return rank(fact_df, ranking, options.measures).orderBy("label_rank")


def _start_stream(
    warehouse: Warehouse, kind: str, source_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    spark = warehouse.spark
    match kind:
        case "order-items":
            return landing.start_landing(
                Delivery(spark, source_dir),
                exports.ORDER_ITEMS,
                warehouse,
                trigger_interval,
            )
        case "call-posts":
            return calls.start_call_posts(
                read_feed(spark, source_dir, exports.CALL_POSTS),
                warehouse,
                trigger_interval,
            )
        case "call-outcomes":
            outcomes_df = read_feed(spark, source_dir, exports.CALL_OUTCOMES)
            queue_table = tables.WEEKLY_CALL_QUEUE
            return calls.start_latest_outcome(
                outcomes_df,
                warehouse,
                lambda: (
                    warehouse.read(queue_table)
                    if warehouse.exists(queue_table)
                    else None
                ),
                trigger_interval,
            )
        case "stock":
            return stock.start_latest_stock(
                read_feed(spark, source_dir, exports.STOCK), warehouse, trigger_interval
            )
        case _:
            items_df = read_feed(spark, source_dir, exports.ORDER_ITEMS)
            return revenue.start_monthly_revenue(
                items_df, WarehouseDatasets(warehouse), warehouse, trigger_interval
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--name",
        default="tallyhouse",
        help="the prefix of the warehouse's schemas in the catalog",
    )
    parser.add_argument(
        "--out", help="write a command's whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=250, help="rows to print when there is no --out"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, description: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command(
        "refresh", "run the night, or continue one that stopped", _run_refresh
    )
    refresh_parser.add_argument("delivery", help="the folder with erp/ and crm/")
    refresh_parser.add_argument("--serving-cut", type=date.fromisoformat, required=True)
    refresh_parser.add_argument(
        "--training-cut", type=date.fromisoformat, required=True
    )
    refresh_parser.add_argument(
        "--calendar-start", type=date.fromisoformat, default=DEFAULTS.calendar_start
    )
    refresh_parser.add_argument("--queue-size", type=int, default=DEFAULTS.queue_size)
    refresh_parser.add_argument(
        "--volume-band",
        type=int,
        nargs=2,
        default=DEFAULTS.volume_band,
        metavar=("MIN", "MAX"),
    )
    refresh_parser.add_argument("--control-total", type=Decimal)
    refresh_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    refresh_parser.add_argument(
        "--enforce",
        action="store_true",
        help="withhold whatever builds on a gate that fails",
    )
    refresh_parser.add_argument(
        "--enforce-only",
        nargs="+",
        choices=GATES,
        default=(),
        help="the same for these gates alone",
    )

    add_command(
        "merge-orders",
        "merge changed clean orders into the fact",
        lambda wh, _: merge_late_orders(wh, WarehouseDatasets(wh)),
    )
    add_command(
        "load-posts", "validate and store call results from Parquet", _load_posts
    ).add_argument("path")
    calls_parser = add_command(
        "calls",
        "show the week's call list",
        lambda wh, opts: reports.get_call_list(wh, opts.seller),
    )
    calls_parser.add_argument("--seller")
    add_command(
        "briefing",
        "show every call with its history and offers",
        lambda wh, _: briefing(wh),
    )
    add_command(
        "report", "show a report", lambda wh, opts: REPORTS[opts.report](wh)
    ).add_argument("report", choices=REPORTS)
    promote_parser = add_command(
        "promote",
        "put a saved model into production",
        lambda wh, opts: ModelStore(wh).promote(opts.version),
    )
    promote_parser.add_argument("version", type=int)

    measure_parser = add_command(
        "measure", "show named measures of the sales fact", _query_measures
    )
    measure_parser.add_argument("measures", nargs="+")
    measure_parser.add_argument("--by", nargs="+", default=(), metavar="DIMENSION")
    measure_parser.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
    )
    measure_parser.add_argument(
        "--order", choices=("descending", "ascending"), help="rank by the first measure"
    )
    measure_parser.add_argument("--top", type=int, help="rank, and keep only so many")

    stream_parser = add_command(
        "stream",
        "take in new files",
        lambda wh, opts: _start_stream(
            wh, opts.kind, opts.folder, opts.every
        ).awaitTermination(),
    )
    stream_parser.add_argument("kind", choices=STREAMS)
    stream_parser.add_argument(
        "folder", help="a delivery for order-items, else a folder of Parquet files"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser
