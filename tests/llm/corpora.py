"""Helpers for building small synthetic corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import create_local_dataframe

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = """
    id row key size salt rank copy copies bucket component digest mentions serial rate weight position target
    identity host recurring length shard first _salt a.b
""".split()


def random_text(seed: object, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds share almost no words."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    rng = random.Random(repr(seed))
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text((seed, index), 1) + "x"
    return " ".join(words)


def word_shingles(text: str | None, size: int = 5) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    if not words:
        return [(None, text or "")]
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "doc_id BIGINT, text STRING"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
