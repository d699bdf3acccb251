"""Change detection between two snapshots of a table."""

from pyspark.sql import DataFrame


def get_changed_rows(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return the key of each changed row, with the full row in the ``before`` and ``after`` structs.

    ``before`` is null for inserts and ``after`` is null for deletes. Keys must be unique in both snapshots.
    """
    row_struct = f"struct({', '.join(after_df.columns)})"
    return (
        before_df.selectExpr(key, f"{row_struct} AS before")
        .join(after_df.selectExpr(key, f"{row_struct} AS after"), key, "full")
        .filter("NOT (before <=> after)")
    )
