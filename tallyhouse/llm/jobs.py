"""Jobs that run each corpus operator on its full input table in ``data_dir``, with default parameters."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from tallyhouse.llm.bpe.columns import decode, encode
from tallyhouse.llm.bpe.vocabulary import Vocabulary, load_vocabulary
from tallyhouse.llm.embeddings.dedup import find_near_duplicate_vectors
from tallyhouse.llm.fingerprints import Fingerprinter
from tallyhouse.llm.licenses.scan import scan_licenses
from tallyhouse.llm.minhash.dedup import group_near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.pages.extraction import extract_main_text
from tallyhouse.llm.pii.surrogates import pseudonymise
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.sharding.packing import pack_documents
from tallyhouse.llm.tables import read_table

logger = logging.getLogger(__name__)

SECRET_CONF_KEY = "spark.tallyhouse.surrogateSecret"
VOCABULARY_FILE = "word_bpe_49k.json"
NUM_SHARDS = 24


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Read the surrogate secret from the session config. The fallback is publicly known and only safe for testing."""
    secret = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret:
        logger.warning(
            "%s is not set: anyone can check a guess at the value behind a surrogate",
            SECRET_CONF_KEY,
        )
    return (secret or "trial").encode()


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes, with their coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights with the documents labelled good as the target, and flag the sampled documents."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte fingerprint per document for estimating pairwise similarity."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", Fingerprinter().fingerprint("text").alias("fingerprint")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts.

    ``law`` names the balancing metric. Packing gives no guarantees when a shard is added, so ``grown_shard`` is null.
    """
    packed = pack_documents(read_table(spark, data_dir, "documents"), shards=shards)
    return packed.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials in each document with surrogates, and report their locations."""
    return pseudonymise(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_surrogate_secret(spark),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's token count and digests of its token ids and decoded text, for comparing tokenizers."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", encode("text", vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and group each vector's near-duplicates, and flag the one to keep in each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
