"""Salting and tiling helpers for skewed groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import columns

NUM_SALTS = 64
TILE_COLUMNS = ("tile_row", "tile_column")


def salt(salt_by: str) -> str:
    """Return SQL for a salt in ``[0, NUM_SALTS)``, used to spread a hot key's rows across that many tasks."""
    return f"CAST(pmod(xxhash64({salt_by}), {NUM_SALTS}) AS INT)"


def collect_salt_mask(salt_col: str) -> str:
    """Return SQL that aggregates a group's salts into a bitmask, to avoid replicating small groups to every salt."""
    return f"bit_or(shiftleft(1L, {salt_col}))"


def explode_salts(mask: str) -> str:
    """Return SQL that explodes a bitmask into one row per salt."""
    return (
        f"explode(filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit({mask}, bit) = 1))"
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: str = "true",
    **aggregates: str,
) -> DataFrame:
    """Add group-level ``aggregates`` to every row and keep only the groups that satisfy ``having``.

    This is equivalent to a window aggregate but avoids sending a whole group to one task. Aggregates are partially
    computed before the shuffle, then joined back on the keys and a salt hashed from ``salt_by``. Adaptive query
    execution can split a skewed salt further.

    ``df`` is scanned twice, and its keys must not be null.
    """
    salted = df.selectExpr("*", f"{salt(salt_by)} AS _salt")
    agg_exprs = [f"{expression} AS {name}" for name, expression in aggregates.items()]
    salted_aggregates = (
        salted.groupBy(*keys)
        .agg(
            *columns(
                *agg_exprs,
                f"{collect_salt_mask('_salt')} AS _salts",
                f"{having} AS _wanted",
            )
        )
        .filter("_wanted")
        .selectExpr(*keys, *aggregates, f"{explode_salts('_salts')} AS _salt")
    )
    return salted.join(salted_aggregates, [*keys, "_salt"]).drop("_salt")


def replicate_to_tiles(members: DataFrame, key: str, block_size: int) -> DataFrame:
    """Replicate rows into bounded-size tiles so that each (probe, member) pair in a group is co-located in one tile.

    ``members`` has ``key``, ``id``, a positive ``size`` and a ``probe`` flag. Each tile is identified by ``key`` and
    ``TILE_COLUMNS``, and its probes and members each total about ``block_size``. Probes are also members, so in the
    output ``probe`` indicates the role of each replica. Groups without probes are dropped.
    """
    with_grid_size = with_group_aggregates(
        members,
        [key],
        "id",
        having="bool_or(probe)",
        _rows=f"ceil(sum(size) FILTER (WHERE probe) / {block_size:d})",
        _columns=f"ceil(sum(size) / {block_size:d})",
    )
    probe_tiles = "transform(sequence(0L, _columns - 1), other -> array(1L, pmod(xxhash64(id), _rows), other))"
    member_tiles = "transform(sequence(0L, _rows - 1), other -> array(0L, other, pmod(xxhash64(id), _columns)))"
    replicated = with_grid_size.selectExpr(
        "*",
        f"explode(concat(IF(probe, {probe_tiles}, array()), {member_tiles})) AS _place",
    )
    return replicated.selectExpr(
        *(name for name in members.columns if name != "probe"),
        "_place[0] = 1 AS probe",
        f"_place[1] AS {TILE_COLUMNS[0]}",
        f"_place[2] AS {TILE_COLUMNS[1]}",
    )
