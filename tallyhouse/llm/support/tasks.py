"""Handing texts to Python inside Spark tasks, a bounded amount at a time."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tallyhouse
from tallyhouse.session import apply_runtime_defaults
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import get_scratch_root

CHUNK_BYTES = 2**19
_ARROW_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2**21))
_COUNTER_SLICES = 512
_SHIPPED_TO = WeakSet()
_SHIPPING = threading.Lock()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Make a session ready for the corpus operators. Settings that its owner has chosen stay as they are."""
    with _SHIPPING:
        if spark.sparkContext not in _SHIPPED_TO:
            _ship_library(spark)
            _SHIPPED_TO.add(spark.sparkContext)
    if spark.conf.get(_ARROW_BATCH_LIMIT[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_LIMIT)
    return apply_runtime_defaults(spark)


def _ship_library(spark: SparkSession) -> None:
    """Send the library's modules to the executors, unless it was itself submitted as an archive."""
    package = Path(tallyhouse.__file__).parent
    if not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.write(module, module.relative_to(package.parent))
    folder = Folder(spark, get_scratch_root(spark))
    name = f"tallyhouse-{uuid4().hex[:12]}.zip"
    folder.create_file(name, content.getvalue())
    spark.sparkContext.addPyFile(quote(f"{folder.path}/{name}", safe=":/@"))


def make_arrow_udf(compute: Callable, returns: str | DataType) -> Callable[..., Column]:
    """``compute`` as an Arrow UDF of the active session."""
    prepare_session(SparkSession.active())
    return arrow_udf(compute, returns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_digest(text: str = "text") -> Column:
    """A key that equal texts share, and no others. A null text counts as empty."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def iter_text_chunks(column: pa.Array) -> Iterator[list[str]]:
    """Consecutive whole texts, about ``CHUNK_BYTES`` at a time. Null is empty; broken UTF-8 becomes U+FFFD."""
    encoded = column.cast(pa.large_binary()).fill_null(b"")
    chunk = np.cumsum(pc.binary_length(encoded).to_numpy() + 64) // CHUNK_BYTES
    for begin, rows in zip(
        *np.unique(chunk, return_index=True, return_counts=True)[1:]
    ):
        yield [
            text.decode(errors="replace")
            for text in encoded.slice(begin, rows).to_pylist()
        ]


def iter_texts(column: pa.Array) -> Iterator[str]:
    """The texts of ``text_chunks``, one by one."""
    return (text for chunk in iter_text_chunks(column) for text in chunk)


def make_text_udf(
    compute: Callable[[list[str]], Iterable], returns: str
) -> Callable[[Column | str], Column]:
    """Make a column function of ``compute``, which takes a chunk of texts and gives one value for each."""
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(compute(chunk), arrow_type) for chunk in iter_text_chunks(texts)
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *parts])

    apply.__name__ = compute.__name__
    return make_arrow_udf(apply, spark_type)


def aggregate_counters(
    frame: DataFrame, hits: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """How often each of ``size`` counters is hit over all rows; ``hits`` gives the counters that a batch hits.

    Every task adds up its own rows, and reducers add up one slice of the counters each. What a task holds and what
    comes back is ``size`` numbers, however large the table is.
    """
    width = -(-size // _COUNTER_SLICES)
    schema = "start BIGINT, counts BINARY"

    def packed(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if used := {
            start: counts.tobytes() for start, counts in slices.items() if counts.any()
        }:
            yield pa.record_batch({"start": list(used), "counts": list(used.values())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            for indexes in hits(batch):
                np.add.at(counters, indexes, 1)
        yield from packed(
            {start: counters[start : start + width] for start in range(0, size, width)}
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = {}
        for batch in batches:
            for start, counts in zip(*batch.to_pydict().values()):
                slices[start] = slices.get(start, 0) + np.frombuffer(counts, np.int64)
        yield from packed(slices)

    prepare_session(frame.sparkSession)
    totals = np.zeros(size, np.int64)
    for start, counts in (
        frame.mapInArrow(count, schema)
        .repartition("start")
        .mapInArrow(add, schema)
        .collect()
    ):
        totals[start : start + width] = np.frombuffer(counts, np.int64)
    return totals
