"""CSV I/O in the dialect of statistical tools: a header row, doubled quotes and ``NA`` for null.

Spark can split a large file across tasks only if no quoted field contains a line break. By default,
a quick splittable scan checks each file for this. Pass ``multiline`` to specify it for all files
and skip the scan.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    count,
    inline,
    lit,
    nullif,
    octet_length,
    replace,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from statloom.functions.expressions import case_when, column
from statloom.functions.numbers import parse_integer
from statloom.storage import create_small_table

NULL_VALUE = "NA"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": NULL_VALUE,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

# Regex for the values of each type, narrowest type first.
_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "decimal(38,0)": "[+-]?[0-9]+",
    "double": r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Inf(?:inity)?)|NaN",
    "boolean": "TRUE|FALSE|True|False|true|false",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?",
}

# Maps each column type to its reported kind and the narrower types that can be widened to it.
_COLUMN_TYPES = {
    "bigint": ("number", []),
    "decimal(38,0)": ("number", ["bigint"]),
    "double": ("number", ["bigint", "decimal(38,0)"]),
    "boolean": ("logical", []),
    "date": ("date", []),
    "timestamp_ntz": ("datetime", ["date"]),
}
_TYPE_BITS = {name: 2**i for i, name in enumerate([*_TYPE_PATTERNS, "string"])}


@dataclass(frozen=True)
class InferredTable:
    """A typed table and a profile of each column's ``kind``, null count and ``data_type``."""

    table: DataFrame
    columns: DataFrame


@dataclass(frozen=True)
class IngestedTable:
    """A persisted typed table with per-record parse errors in ``faults``, plus an error table."""

    table: DataFrame
    faults: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool | None = None,
    faults: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder. Empty values, ``NA`` and values that fail to parse become null.

    Schema columns are matched by header name, so files may have extra or reordered columns.
    Integers may be written as ``2.0`` or ``1e3``. ``faults`` names an output column that lists each
    record's parse errors. Without a schema, types are inferred and there are no parse errors.
    """
    if schema is None:
        return infer_csv(spark, path, multiline).table
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed_cols = [
        _parse_cell(column(f.name), f.dataType).alias(f.name) for f in fields
    ]
    parse_errors = (
        when(
            column(field.name).isNotNull() & parsed.isNull(),
            struct(
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("declared_type"),
                column(field.name).alias("cell"),
            ),
        )
        for field, parsed in zip(fields, parsed_cols)
    )
    error_cols = [array_compact(array(*parse_errors)).alias(faults)] if faults else []
    return _read_raw_csv(spark, path, multiline).select(*parsed_cols, *error_cols)


def ingest_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    ids: list[str],
    output: str,
    multiline: bool | None = None,
) -> IngestedTable:
    """Store every record in ``table.parquet``, and its faults by ``ids`` in ``faults.parquet``."""
    metrics = Observation()
    records = read_csv(spark, path, schema, multiline, faults="faults")
    records.observe(metrics, count("*").alias("n")).write.parquet(
        f"{output}/table.parquet"
    )
    written_df = spark.read.parquet(f"{output}/table.parquet")
    if (n_written := written_df.count()) != metrics.get["n"]:
        raise ValueError(
            f"{metrics.get['n']} records were read, but {n_written} are stored"
        )
    written_df.select(*ids, inline("faults")).write.parquet(f"{output}/faults.parquet")
    return IngestedTable(written_df, spark.read.parquet(f"{output}/faults.parquet"))


def infer_csv(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> InferredTable:
    """Read CSV data, inferring each column's narrowest type in one pass over all records."""
    raw_df = _read_raw_csv(spark, path, multiline)
    n_rows, *col_stats = raw_df.agg(
        count("*"), *map(_type_inference_agg, raw_df.columns)
    ).first()
    typed_cols, report = [], []
    for column_no, (name, stats) in enumerate(zip(raw_df.columns, col_stats), start=1):
        data_type, kind = _infer_narrowest_type(stats.seen)
        typed_cols.append(column(name).cast(data_type).alias(name))
        report.append((name, column_no, kind, n_rows, n_rows - stats.filled, data_type))
    schema = """column_name string, column_no int, kind string, n_rows bigint, n_missing bigint,
        data_type string"""
    return InferredTable(
        raw_df.select(*typed_cols), create_small_table(spark, report, schema)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files compatible with `read_csv`."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def _read_raw_csv(spark: SparkSession, path: str, multiline: bool | None) -> DataFrame:
    def scan(is_multiline: bool) -> DataFrame:
        return spark.read.options(
            **_CSV_OPTIONS, multiLine=is_multiline, enforceSchema=False
        ).csv(path)

    if multiline is None and (unsplittable := _find_multiline_files(spark, path)):
        # Spark prunes files using the path filter, so each file is read only once.
        multiline_df, split_df = scan(True), scan(False)
        df = multiline_df.where(_source_file_path(multiline_df).isin(unsplittable))
        if len(unsplittable) < len(multiline_df.inputFiles()):
            df = df.unionByName(
                split_df.where(~_source_file_path(split_df).isin(unsplittable))
            )
    else:
        df = scan(bool(multiline))
    return df.select(
        *(nullif(column(name), lit("")).alias(name) for name in df.columns)
    )


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Find files with multiline fields, indicated by a line with an odd number of quotes."""
    lines = spark.read.text(path)
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    files = (
        lines.where(quote_count % 2 == 1).select(_source_file_path(lines)).distinct()
    )
    return [file for (file,) in files.collect()]


def _source_file_path(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["file_path"]


def _parse_cell(cell: Column, data_type: DataType) -> Column:
    return (
        parse_integer(cell) if isinstance(data_type, IntegralType) else cell
    ).try_cast(data_type)


def _type_inference_agg(name: str) -> Column:
    """Aggregate a column into a bitmask of types (``seen``) and a non-null count (``filled``)."""
    cell = column(name)
    type_cases = (
        (
            cell.rlike(rf"\A(?:{pattern})\z") & cell.try_cast(data_type).isNotNull(),
            _TYPE_BITS[data_type],
        )
        for data_type, pattern in _TYPE_PATTERNS.items()
    )
    type_mask = bit_or(case_when(*type_cases, (cell.isNotNull(), _TYPE_BITS["string"])))
    return struct(type_mask.alias("seen"), count(cell).alias("filled"))


def _infer_narrowest_type(type_mask: int | None) -> tuple[str, str]:
    if type_mask is None:
        return "string", "empty"
    for data_type, (kind, narrower_types) in _COLUMN_TYPES.items():
        if not type_mask & ~sum(
            _TYPE_BITS[name] for name in (data_type, *narrower_types)
        ):
            return data_type, kind
    return "string", "text"
