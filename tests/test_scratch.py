"""Tests for scratch storage compression."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from tallyhouse.sources.scratch import staged


def test_staged_files_use_zstd_compression(spark):
    staged_df = staged(spark.range(100, numPartitions=2))
    footers = [pq.read_metadata(urlparse(uri).path) for uri in staged_df.inputFiles()]
    assert staged_df.count() == 100 and {
        footer.row_group(0).column(0).compression for footer in footers
    } == {"ZSTD"}
