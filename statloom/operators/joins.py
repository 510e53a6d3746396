"""Equi-joins that handle skew, where one key accounts for many of the input or output rows.

The size of the right side is estimated first. If small, it is broadcast to avoid shuffling the left
side. Otherwise both sides are shuffled, and hot keys are salted across several tasks. The salt is a
row hash, so it is deterministic across retries; Spark's adaptive skew join splits exact duplicates.
In high fan-out joins, broadcast or not, hot keys are detected by left count times right count.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    StringType,
    StructType,
)

from statloom.functions.expressions import column
from statloom.operators.columns import columns_of_type
from statloom.operators.ordering import add_row_numbers
from statloom.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS, TASK_ROWS
from statloom.storage import materialize, materialize_with_metric

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# When sampling for hot keys, draw about this many rows from a key that has exactly TASK_ROWS rows.
_SAMPLE_ROWS_PER_TASK = 200

# With at most this many right rows per key, the fan-out is too low to justify counting output rows.
_FAN_OUT_THRESHOLD = 32


def join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | None = None,
    how: str = "inner",
    nulls_match: bool = True,
    unique: bool = False,
    history: DataFrame | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Equi-join to a materialized table, by default on all common columns.

    The join is null-safe unless ``nulls_match`` is false, and duplicate keys multiply rows.
    ``right`` is scanned an extra time to estimate its size; use `attach` if it is expensive to
    compute. Set ``unique`` if its keys are unique or nearly so. ``partitions`` is the minimum
    partition count if the sides are shuffled; by default Spark chooses.

    ``left`` may be a streaming DataFrame. A stream cannot be profiled, so its hot keys are detected
    from ``history``, a materialized table of all its rows so far.
    """
    keys = (
        [name for name in left.columns if name in right.columns]
        if on is None
        else list(on)
    )
    if not keys:
        raise ValueError("a join needs at least one key")
    if not nulls_match:
        right = right.where(
            reduce(Column.__and__, (column(key).isNotNull() for key in keys))
        )
    if unique or how not in ("inner", "left") or left.isStreaming:
        size_bytes = right.agg(_estimate_size_bytes(right)).first()[0] or 0
        return _join_by_size(
            left, right, size_bytes, keys, how, False, history, partitions
        )
    key_stats_df = right.groupBy(*keys).agg(
        _estimate_size_bytes(right).alias("_size"), count("*").alias("_n")
    )
    size_bytes, max_fan_out = key_stats_df.agg(F.sum("_size"), F.max("_n")).first()
    has_high_fan_out = (max_fan_out or 0) > _FAN_OUT_THRESHOLD
    return _join_by_size(
        left, right, size_bytes or 0, keys, how, has_high_fan_out, partitions=partitions
    )


def attach(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "left",
    partitions: int = 0,
) -> DataFrame:
    """Join a derived table, such as group totals, materializing and sizing it in one pass.

    The join is null-safe. Without keys, ``summary`` must have at most one row, added to every row.
    """
    if not on:
        summary_struct = materialize(summary).select(struct("*")).scalar()
        return (
            rows.withColumn("_summary", summary_struct)
            .select("*", "_summary.*")
            .drop("_summary")
        )
    materialized_df, size_bytes = materialize_with_metric(
        summary, _estimate_size_bytes(summary)
    )
    return _join_by_size(
        rows, materialized_df, size_bytes, list(on), how, partitions=partitions
    )


def flag_members(
    rows: DataFrame, members: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``members``."""
    member_keys_df = members.select(*on).distinct().withColumn(name, lit(True))
    return attach(rows, member_keys_df, on).fillna({name: False})


def bind_columns(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[str],
    right_order: Sequence[str],
    position_col: str | None = None,
) -> DataFrame:
    """Join two DataFrames of equal length by row number, each in its own sort order.

    The row number is kept as ``position_col`` if given. Shared columns are taken from ``left``.
    """
    if left.count() != right.count():
        raise ValueError("the two tables differ in length")
    numbered_right = add_row_numbers(right, right_order, name="_place").drop(
        *left.columns
    )
    joined_df = add_row_numbers(left, left_order, name="_place").join(
        numbered_right, "_place"
    )
    return (
        joined_df.withColumnRenamed("_place", position_col)
        if position_col
        else joined_df.drop("_place")
    )


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the size in bytes of the rows in a join hash table."""
    variable_width_cols = columns_of_type(
        df, StringType, BinaryType, ArrayType, MapType, StructType
    )
    lengths = (
        coalesce(octet_length(column(name).cast("string")), lit(0))
        for name in variable_width_cols
    )
    return F.sum(sum(lengths, lit(16 * len(df.columns)).cast("long")))


def _join_by_size(
    left: DataFrame,
    right: DataFrame,
    size_bytes: int,
    keys: list[str],
    how: str,
    has_high_fan_out: bool = False,
    history: DataFrame | None = None,
    partitions: int = 0,
) -> DataFrame:
    if how not in _JOIN_TYPES:
        raise ValueError(f"the kind of join must be one of {_JOIN_TYPES}")
    can_broadcast = size_bytes <= BROADCAST_BYTES.get(left.sparkSession)
    static_left = history if left.isStreaming else left
    if static_left is not None and (has_high_fan_out or not can_broadcast):
        key_counts_df = (
            _count_join_rows_by_key(static_left, right, keys)
            if has_high_fan_out
            else _estimate_key_counts(static_left, keys)
        )
        num_tasks = max(partitions, SHUFFLE_PARTITIONS.get(left.sparkSession))
        hot_keys_df, num_hot_keys = materialize_with_metric(
            _find_hot_keys(key_counts_df, num_tasks), count("*")
        )
        if num_hot_keys and can_broadcast:
            left = _repartition_hot_rows(left, hot_keys_df, keys)
        elif num_hot_keys or (partitions and not can_broadcast):
            return _salted_join(
                left,
                right,
                hot_keys_df,
                keys,
                how,
                num_tasks if has_high_fan_out or partitions else 0,
            )
    return _equi_join(
        left, right.hint("broadcast" if can_broadcast else "merge"), keys, how
    )


def _equi_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys_df: DataFrame,
    keys: list[str],
    how: str,
    partitions: int,
) -> DataFrame:
    """Join with hot keys salted: left rows get one salt, and right rows are replicated to all."""

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined_df = _equi_join(side, broadcast(hot_keys_df), keys, "left")
        return joined_df.withColumn("_salt", salt).drop("_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_left = add_salt(left, pmod(_row_hash(left), num_salts))
    salted_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    if not partitions:
        return _equi_join(
            salted_left, salted_right.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt")
    # AQE coalesces partitions by input size unless the partition count is set explicitly.
    key_schema = (
        salted_left.select(*keys, "_salt")
        .union(salted_right.select(*keys, "_salt"))
        .schema
    )
    salted_left, salted_right = (
        side.withColumn(
            "_salt", struct(*keys, "_salt").cast(key_schema.toNullable())
        ).repartition(partitions, "_salt")
        for side in (salted_left, salted_right)
    )
    return salted_left.join(salted_right.drop(*keys).hint("merge"), "_salt", how).drop(
        "_salt"
    )


def _repartition_hot_rows(
    rows: DataFrame, hot_keys_df: DataFrame, keys: list[str]
) -> DataFrame:
    skewed_df, remaining_df = (
        _equi_join(rows, broadcast(hot_keys_df), keys, how) for how in _JOIN_TYPES[2:]
    )
    return remaining_df.union(
        skewed_df.repartition(SHUFFLE_PARTITIONS.get(rows.sparkSession))
    )


def _row_hash(rows: DataFrame) -> Column:
    return xxhash64(lit(0), *map(column, columns_of_type(rows, AtomicType)))


def _estimate_key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    fraction = min(1.0, _SAMPLE_ROWS_PER_TASK / TASK_ROWS.get(rows.sparkSession))
    sample_df = rows.select(*keys).sample(fraction, seed=0)
    return sample_df.groupBy(*keys).agg((count("*") / fraction).alias("_load"))


def _count_join_rows_by_key(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    right_counts_df = right.groupBy(*keys).agg(
        count("*").cast("double").alias("_partners")
    )
    joined_df = _equi_join(
        left.groupBy(*keys).agg(count("*").alias("_n")), right_counts_df, keys, "left"
    )
    return joined_df.select(
        *keys, (col("_n") * coalesce("_partners", lit(1))).alias("_load")
    )


def _find_hot_keys(key_counts_df: DataFrame, partitions: int) -> DataFrame:
    """Return keys whose output row count ``_load`` exceeds `TASK_ROWS`, with their salt counts.

    This only affects how work is distributed; other keys are joined unsalted. The result is capped
    at ``partitions`` keys, since no more than that can each exceed the average partition size.
    """
    rows_per_task = TASK_ROWS.get(key_counts_df.sparkSession)
    hot_keys_df = (
        key_counts_df.where(col("_load") > rows_per_task)
        .orderBy(desc("_load"))
        .limit(partitions)
    )
    num_salts = least(ceil(col("_load") / rows_per_task), lit(partitions))
    return hot_keys_df.withColumn("_salts", num_salts).drop("_load")
