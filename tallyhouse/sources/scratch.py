"""Working storage that outlives any executor: the shared folder named in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder, escape_glob

_SETUP_LOCK = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out. It gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.startswith(
            Folder(spark, configured_dir).uri().rstrip("/") + "/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_create_temp_folder(sc.master))
    return sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputing it. Rows stay in the same partitions even if executors are lost."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet and read it back, at a higher fixed cost but lower per-row cost than ``materialise``.

    This enables column pruning and gives Spark an accurate size when it decides whether to broadcast.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "staged")
    df.write.option("compression", "zstd").parquet(staging_path)
    return spark.read.schema(df.schema).parquet(escape_glob(staging_path))
