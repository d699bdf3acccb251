"""The corpus tables, each stored as ``<data_dir>/<name>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality (1 is good), for a subset of the documents
- ``embeddings``: vec_id, embedding
- ``pages``: page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.support.tasks import prepare_session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full corpus table, including any extra columns."""
    return prepare_session(spark).read.parquet(f"{data_dir}/{name}.parquet")
