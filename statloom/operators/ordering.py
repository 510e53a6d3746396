"""Row numbers, running totals and forward fills over groups of any size.

A standard window sorts an entire group in one task. These operators split each group into buckets
of consecutive rows. The window runs within each bucket, and a summary table with one row per bucket
carries over the aggregate of the preceding buckets.

By default the input is materialized and counted, then range-partitioned if it exceeds one bucket.
Both steps are skipped if it already has a `BUCKET` column, e.g. from `bucket_by_position`. In that
case the column is preserved, so chained operators share a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from statloom.functions.expressions import ColumnOrName, column
from statloom.settings import TASK_ROWS
from statloom.storage import materialize, materialize_with_metric

BUCKET = "_bucket"


def bucket_key(by: Sequence[str], bucket_number: Column) -> Column:
    """Build a key identifying a group's bucket. Using a struct makes null groups compare equal."""
    group_key = struct(*by) if by else lit(0)
    return struct(group_key.alias("group"), bucket_number.alias("number"))


def bucket_group_column(name: str) -> Column:
    """Extract a grouping column from the row's `BUCKET` struct."""
    return col(BUCKET)["group"][name].alias(name)


def bucket_by_position(
    df: DataFrame, position_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `BUCKET` based on an integer position column, which must be unique within each group."""
    bucket_number = floor(column(position_col) / TASK_ROWS.get(df.sparkSession))
    return df.withColumn(BUCKET, bucket_key(by, bucket_number))


def all_buckets_window() -> WindowSpec:
    """Return a window over all of a group's buckets. Expects one row per `BUCKET`."""
    return Window.partitionBy(f"{BUCKET}.group")


def preceding_buckets_window() -> WindowSpec:
    """Return a window over a group's preceding buckets. Expects one row per `BUCKET`."""
    return (
        all_buckets_window()
        .orderBy(f"{BUCKET}.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_running_totals(
    df: DataFrame,
    cols: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``NAME_running`` and the group total ``NAME_total``."""
    bucketed_df, may_span_buckets = _assign_buckets(df, order, by)
    sums = {name: F.sum(coalesce(column(name), lit(0))) for name in cols}

    def add_sums(input_df: DataFrame, suffix: str, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {name + suffix: sums[name].over(window) for name in cols}
        )

    result_df = add_sums(bucketed_df, "_running", _running_bucket_window(order))
    if not may_span_buckets:
        return add_sums(result_df, "_total", Window.partitionBy(BUCKET)).drop(BUCKET)

    bucket_totals_df = bucketed_df.groupBy(BUCKET).agg(
        *(sums[name].alias(name) for name in cols)
    )
    carryover_df = add_sums(
        add_sums(bucket_totals_df, "_prior", preceding_buckets_window()),
        "_total",
        all_buckets_window(),
    )
    result_df = _join_bucket_carryover(result_df, carryover_df.drop(*cols))
    total_cols = []
    for name in cols:
        running_total = column(f"{name}_running") + coalesce(
            column(f"{name}_prior"), lit(0)
        )
        total_cols += [running_total.alias(f"{name}_running"), column(f"{name}_total")]
    return result_df.select(*map(column, df.columns), *total_cols)


def add_row_numbers(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group. ``order`` should have no ties."""
    numbered_df = add_running_totals(df.withColumn("_one", lit(1)), ["_one"], order, by)
    return numbered_df.withColumnRenamed("_one_running", name).drop(
        "_one", "_one_total"
    )


def forward_fill(
    df: DataFrame, name: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fill a column's nulls with the group's previous non-null value, in ascending order."""
    bucketed_df, _ = _assign_buckets(df, order, by)
    value = column(name)
    last_non_null = max_by(value, when(value.isNotNull(), struct(*order)))
    carryover_df = (
        bucketed_df.groupBy(BUCKET)
        .agg(last_non_null.alias("_latest"))
        .select(
            BUCKET,
            F.last("_latest", True).over(preceding_buckets_window()).alias("_carried"),
        )
    )
    windowed_df = bucketed_df.withColumn(
        name, F.last(value, True).over(_running_bucket_window(order))
    )
    filled_df = _join_bucket_carryover(windowed_df, carryover_df).withColumn(
        name, coalesce(value, "_carried")
    )
    return filled_df.select(*map(column, df.columns))


def slice_rows(
    df: DataFrame,
    first: int,
    last: int,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str | None = None,
) -> DataFrame:
    """Return rows ``first`` to ``last`` of each group (1-based, inclusive).

    The row number is kept as ``name`` if given. When ``last`` is small, Spark applies a window
    group limit before the shuffle.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if by and last <= group_limit_threshold:
        numbered_df = top_rows(df, last, order, by, name="_place")
    else:
        numbered_df = add_row_numbers(df, order, by, "_place")
    sliced_df = numbered_df.where(col("_place").between(first, last))
    return (
        sliced_df.withColumnRenamed("_place", name)
        if name
        else sliced_df.drop("_place")
    )


def top_rows(
    df: DataFrame,
    n: int,
    order: Sequence[ColumnOrName],
    by: Sequence[ColumnOrName],
    keep_ties: bool = False,
    name: str = "place",
) -> DataFrame:
    """Return each group's top ``n`` rows with their rank. Spark limits groups before shuffling."""
    rank = F.rank() if keep_ties else row_number()
    ranked_df = df.withColumn(name, rank.over(Window.partitionBy(*by).orderBy(*order)))
    return ranked_df.where(col(name) <= n)


def _join_bucket_carryover(
    windowed_df: DataFrame, carryover_df: DataFrame
) -> DataFrame:
    """Sort-merge join on `BUCKET`, reusing the window's partitioning and sort to avoid a shuffle."""
    return windowed_df.join(carryover_df.hint("merge"), BUCKET)


def _running_bucket_window(order: Sequence[ColumnOrName]) -> WindowSpec:
    return (
        Window.partitionBy(BUCKET)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _assign_buckets(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the DataFrame with a `BUCKET` column, and whether a group may span several buckets."""
    if BUCKET in df.columns:
        return df, True
    single_bucket_df = df.withColumn(BUCKET, bucket_key(by, lit(0)))
    materialized_df, row_count = materialize_with_metric(single_bucket_df, count("*"))
    if row_count <= TASK_ROWS.get(df.sparkSession):
        return materialized_df, False
    sorted_df = (
        materialized_df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumn("_position", monotonically_increasing_id())
    )
    # Each job samples its own range bounds, so materialize to keep buckets consistent across jobs.
    return (
        materialize(bucket_by_position(sorted_df, "_position", by).drop("_position")),
        True,
    )
