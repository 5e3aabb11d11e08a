"""Joins that keep tasks balanced when join keys are skewed."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import quoted
from leadflow.session import get_shuffle_partitions
from leadflow.workspace import checkpoint

Keys = str | Sequence[str]
MAX_BROADCAST_BYTES = 10 * 2**20
# A join key that produces more rows than this is split into tiles, capped at a few tiles per task.
TILE_ROWS = 10_000
_TILES_PER_TASK = 8


def as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one or a few rows per key, using null-safe equality.

    Use this when ``lookup`` is aggregated by the join keys. A plain join would reuse the aggregate's
    partitioning, which prevents adaptive query execution (AQE) from splitting a skewed key: it needs a
    shuffle directly below both sides. The null-safe condition hashes differently, forcing that shuffle.
    Spark still broadcasts the lookup table whenever its measured size allows.
    """
    aliases = {key: f"_key{i}" for i, key in enumerate(as_key_list(keys))}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def flag_members(
    df: DataFrame, members: DataFrame, keys: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the row's key exists in ``members``, which may contain duplicates."""
    member_keys = (
        members.select(*as_key_list(keys)).distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup_join(df, member_keys, keys).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size allows it. Use for DataFrames whose size Spark cannot estimate."""
    return F.broadcast(df) if measured_bytes <= MAX_BROADCAST_BYTES else df


def tiled_join(
    sides: Sequence[DataFrame],
    keys: Keys,
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
    sized_by: Sequence[DataFrame] | None = None,
    at_most: float = math.inf,
) -> DataFrame:
    """Run a multi-way ``inner`` or ``left`` join, salting high-fan-out keys to spread them across tasks.

    AQE detects skew from input bytes, so it misses small inputs with a large join fan-out. Each side of
    such a key is hashed into blocks, and each combination of one block per side (a tile) is joined
    independently. The result equals that of a plain join, which is used if no key needs tiling.

    Args:
        sized_by: Cheaper DataFrames with similar row counts per key, counted instead of ``sides`` to detect skew.
        at_most: A known upper bound on output rows per key. Counting is skipped if it fits in one tile.
    """
    keys, num_partitions = as_key_list(keys), get_shuffle_partitions(
        sides[0].sparkSession
    )
    size_cols = [f"_size{i}" for i in range(len(sides))]
    fanout_sql = " * ".join(f"double({size_col})" for size_col in size_cols)
    num_tiles_sql = (
        f"least({fanout_sql} / {tile_rows}, {_TILES_PER_TASK * num_partitions})"
    )
    blocks_sql = ", ".join(
        f"bigint(round(pow({size_col}, log({fanout_sql}, {num_tiles_sql}))))"
        for size_col in size_cols
    )
    key_sizes = (
        _get_key_sizes(sized_by or sides, keys, F.lit(1))
        .dropna(subset=keys)
        .filter(f"{fanout_sql} > {tile_rows}")
    )
    skewed_keys = key_sizes.selectExpr(*keys, f"array({blocks_sql}) AS _blocks")
    if at_most <= tile_rows or (skewed_keys := checkpoint(skewed_keys)).isEmpty():
        return reduce(lambda joined, side: joined.join(side, keys, how), sides)

    salted_keys = [*keys, "_tile"]
    joined, *others = (
        side.repartition(num_partitions, *salted_keys)
        for side in _replicate_to_tiles(sides, skewed_keys, keys)
    )
    for i, side in enumerate(others, start=1):
        # A side with several blocks has rows for the key, so an empty block must not produce a null-padded row.
        joined = joined.join(
            side.drop("_blocks").withColumn("_met", F.lit(True)), salted_keys, how
        )
        joined = joined.filter(f"_met OR coalesce(_blocks[{i}], 1) = 1").drop("_met")
    return joined.drop("_tile", "_blocks")


def tile(
    left: DataFrame, right: DataFrame, keys: Keys, block_size: int, row_size: Column
) -> list[DataFrame]:
    """Return both sides salted with a ``_tile`` column, for operations that must hold a tile in memory.

    Each side of a key is hashed into blocks whose total ``row_size`` is about ``block_size``. Every pair
    of left and right rows with the same key shares exactly one tile.
    """
    keys, blocks_sql = (
        as_key_list(keys),
        f"array(ceil(_size0 / {block_size}), ceil(_size1 / {block_size})) AS _blocks",
    )
    skewed_keys = (
        _get_key_sizes([left, right], keys, row_size)
        .selectExpr(*keys, blocks_sql)
        .filter("array_max(_blocks) > 1")
    )
    return [
        side.drop("_blocks")
        for side in _replicate_to_tiles([left, right], skewed_keys, keys)
    ]


def _get_key_sizes(
    sides: Sequence[DataFrame], keys: list[str], row_size: Column
) -> DataFrame:
    """Sum ``row_size`` per key and side, with a minimum of 1. A DataFrame used on several sides is read once."""
    side_ids = {side: i for i, side in enumerate(sides)}
    tagged = (
        side.select(*keys, F.lit(i).alias("_side"), row_size.alias("_size"))
        for side, i in side_ids.items()
    )
    totals = (
        f"greatest(sum(IF(_side = {side_ids[side]}, _size, 0)), 1) AS _size{i}"
        for i, side in enumerate(sides)
    )
    return reduce(DataFrame.union, tagged).groupBy(*keys).agg(*map(F.expr, totals))


def _replicate_to_tiles(
    sides: Sequence[DataFrame], skewed_keys: DataFrame, keys: list[str]
) -> list[DataFrame]:
    """Replicate each row to every ``_tile`` that contains its block.

    A tile id is a mixed-radix number with radices ``_blocks``, where each digit is one side's block index.
    """

    def build_tile_count_sql(side_indices: range) -> str:
        return f"({' * '.join(['1L', *(f'_blocks[{i}]' for i in side_indices)])})"

    def replicate_side(side_index: int, side: DataFrame) -> DataFrame:
        columns = list(map(quoted, side.columns))
        radix = f"_blocks[{side_index}]"
        outer_count = build_tile_count_sql(range(side_index))
        stride = build_tile_count_sql(range(side_index + 1, len(sides)))
        tile_id_sql = f"(n DIV {stride} * {radix} + _block) * {stride} + n % {stride}"
        tiles_sql = f"IF(_blocks IS NULL, array(0L), transform(sequence(0L, {outer_count} * {stride} - 1), n -> {tile_id_sql}))"
        salted = lookup_join(side, skewed_keys, keys).withColumn(
            "_block", F.pmod(F.xxhash64(*columns), F.expr(radix))
        )
        return salted.selectExpr(*columns, "_blocks", f"explode({tiles_sql}) AS _tile")

    return [replicate_side(i, side) for i, side in enumerate(sides)]
