"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding.files import PART_BYTES, write_shards
from tallyhouse.llm.tables import read_table
from tallyhouse.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "licenses": jobs.license_scan,
    "near-duplicates": jobs.near_duplicates,
    "quality": jobs.quality_selection,
    "fingerprints": jobs.document_fingerprints,
    "mix": jobs.source_mixture,
    "shard-manifest": jobs.shard_manifest,
    "pseudonymise": jobs.pseudonymised_documents,
    "token-digests": jobs.token_digests,
    "vector-duplicates": jobs.embedding_duplicates,
    "page-texts": jobs.page_texts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(spark or build_session(), options)


def _run_and_write(job: Job, spark: SparkSession, options: argparse.Namespace) -> None:
    job(spark, options.data_dir).write.parquet(options.out)


def _write_shards(spark: SparkSession, options: argparse.Namespace) -> None:
    docs = read_table(spark, options.data_dir, "documents")
    write_shards(docs, options.out, options.capacity, options.count, options.part_bytes)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, description: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("data_dir", help="the folder with the corpus tables")
        subparser.add_argument("out", help="a new folder for the result")
        subparser.set_defaults(run=handler)
        return subparser

    for name, job in JOBS.items():
        add_command(name, job.__doc__.partition("\n")[0], partial(_run_and_write, job))
    shards_parser = add_command(
        "shards",
        "The documents in shards that keep equal texts together.",
        _write_shards,
    )
    sizing_group = shards_parser.add_mutually_exclusive_group(required=True)
    sizing_group.add_argument(
        "--capacity", type=int, help="as few shards of this many bytes as can be found"
    )
    sizing_group.add_argument(
        "--count", type=int, help="this many shards of near equal size"
    )
    shards_parser.add_argument(
        "--part-bytes", type=int, default=PART_BYTES, help="the size of a shard's files"
    )
    return parser
