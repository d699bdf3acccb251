"""From raw documents to a tokenized training mixture.

Each stage takes the session, the previous stage's output, and the corpus table directory. All stages except the last
preserve their input columns. See each operator's docstring for how it handles nulls and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from tallyhouse.llm.bpe.columns import encode
from tallyhouse.llm.jobs import load_default_vocabulary, get_surrogate_secret
from tallyhouse.llm.minhash.dedup import drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.pii.surrogates import pseudonymise
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.tables import read_table
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import staged


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target distribution."""
    return filter_by_quality(docs, read_table(spark, data_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII and credentials with surrogates, and recompute ``n_chars``."""
    pseudonymised_df = pseudonymise(
        docs, get_surrogate_secret(spark), bookkeeping=False
    )
    return pseudonymised_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and shuffle the documents."""
    return mix_sources(docs, bookkeeping=False)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``."""
    encoded_df = docs.select(
        "doc_id", "source", encode("text", load_default_vocabulary()).alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is staged as Parquet in the shared directory and read back."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.out)
