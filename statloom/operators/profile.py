"""Column profiling: one row per column, using a fixed number of passes at any table width."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, StringType

from statloom.functions.expressions import column
from statloom.functions.numbers import finite, sample_sd
from statloom.operators.columns import columns_of_type
from statloom.operators.counting import count_by
from statloom.operators.ordering import top_rows
from statloom.operators.quantiles import compute_quantiles
from statloom.operators.reshape import bind_rows

_PERCENTILES = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0}


def profile(df: DataFrame) -> DataFrame:
    """Return the union of the numeric and text profiles, labeled by ``kind``."""
    profiles = {"numeric": numeric_profile(df)} if _numeric_columns(df) else {}
    if columns_of_type(df, StringType):
        profiles["text"] = text_profile(df)
    if not profiles:
        raise ValueError("the table has no numeric, date or text column")
    return bind_rows(profiles, "kind")


def numeric_profile(df: DataFrame) -> DataFrame:
    """Compute missing counts, mean, standard deviation and exact quartiles per numeric column.

    Date columns are included as days since the Unix epoch.
    """
    numeric_cols = _numeric_columns(df)
    moments = _aggregate_per_column(
        df,
        numeric_cols,
        lambda v: [
            *_missing_value_aggs(v),
            avg(v).alias("mean"),
            sample_sd(v).alias("sd"),
        ],
    )
    quantiles = compute_quantiles(
        _unpivot_values(df, numeric_cols), "value", _PERCENTILES, ["column_name"]
    ).drop("n")
    return moments.join(quantiles, "column_name", "left")


def approximate_profile(df: DataFrame, rank_error: float = 1e-4) -> DataFrame:
    """Compute counts, min, max, approximate quartiles and approximate distinct counts in one pass.

    Quartiles have a relative rank error of at most ``rank_error``. Distinct counts have a typical
    error of 0.4%.
    """

    def build_aggs(value: Column) -> list[Column]:
        quartiles = percentile_approx(value, [0.25, 0.5, 0.75], int(1 / rank_error))
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 16)
        return [
            count(value).alias("n"),
            count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            *(quartiles[i].alias(name) for i, name in enumerate(["p25", "p50", "p75"])),
            hll_sketch_estimate(sketch).alias("n_distinct"),
        ]

    return _aggregate_per_column(df, _numeric_columns(df), build_aggs)


def text_profile(df: DataFrame, top_n: int = 4) -> DataFrame:
    """Compute null, empty and exact distinct counts, lengths and top values per string column."""
    string_cols = {name: column(name) for name in columns_of_type(df, StringType)}

    def build_aggs(value: Column) -> list[Column]:
        return [
            *_missing_value_aggs(value),
            count_if(value == "").alias("n_empty"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        ]

    counts = count_by(
        _unpivot_values(df, string_cols).dropna(), ["column_name", "value"]
    )
    top_values = (
        top_rows(counts, top_n, [desc("n"), "value"], ["column_name"])
        .groupBy("column_name")
        .agg(sort_array(collect_list(struct("place", "value", "n"))).alias("top"))
    )
    # Referencing `n` keeps the shuffle identical in both branches, so Spark reuses the exchange.
    distinct_counts = counts.groupBy("column_name").agg(
        count_if(col("n") > 0).alias("n_unique")
    )
    return (
        _aggregate_per_column(df, string_cols, build_aggs)
        .join(distinct_counts.join(top_values, "column_name"), "column_name", "left")
        .select(
            "column_name",
            "n_missing",
            "complete_rate",
            "n_empty",
            coalesce("n_unique", lit(0)).alias("n_unique"),
            "min_length",
            "max_length",
            coalesce("top.value", array()).alias("top_values"),
            coalesce("top.n", array()).alias("top_counts"),
        )
    )


def _numeric_columns(df: DataFrame) -> dict[str, Column]:
    date_cols = columns_of_type(df, DateType)
    return {
        name: finite(unix_date(column(name)) if name in date_cols else name)
        for name in columns_of_type(df, NumericType, DateType)
    }


def _missing_value_aggs(value: Column) -> list[Column]:
    return [
        (count("*") - count(value)).alias("n_missing"),
        try_divide(count(value), count("*")).alias("complete_rate"),
    ]


def _unpivot_values(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    entries = (
        struct(lit(name).alias("column_name"), value.alias("value"))
        for name, value in columns.items()
    )
    return df.select(inline(array(*entries)))


def _aggregate_per_column(
    df: DataFrame,
    columns: Mapping[str, Column],
    build_aggs: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Apply the same aggregations to every column, returning one row each even for empty input."""
    projected_df = df.select(
        *(value.alias(f"_{i}") for i, value in enumerate(columns.values()))
    )
    agg_structs = (
        struct(lit(name).alias("column_name"), *build_aggs(col(f"_{i}")))
        for i, name in enumerate(columns)
    )
    return projected_df.agg(array(*agg_structs).alias("_columns")).select(
        inline("_columns")
    )
