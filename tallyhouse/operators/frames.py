"""Helpers for creating, combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import columns, literal


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from configuration or report rows. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of summaries with at most one row each into exactly one row, without a join."""
    unioned_df = union_by_name(summaries)
    return unioned_df.agg(
        *columns(*(f"max({name}) AS {name}" for name in unioned_df.columns))
    )


def unpivot(
    df: DataFrame,
    exprs_by_label: Mapping[str, Sequence[str]],
    output_cols: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand each row into one row per entry of ``exprs_by_label``, holding the label and its expression values.

    ``output_cols`` is a comma-separated list of the new column names, starting with the label column.
    """
    structs = ", ".join(
        f"struct({literal(label)} AS label, {_alias_by_position(exprs)})"
        for label, exprs in exprs_by_label.items()
    )
    return df.selectExpr(*keep, f"inline(array({structs})) AS ({output_cols})")


def _alias_by_position(expressions: Sequence[str]) -> str:
    return ", ".join(
        f"{expression} AS value_{position}"
        for position, expression in enumerate(expressions)
    )
