"""Spark stages of substring deduplication, shared by the suffix array and suffix tree methods.

1. Shuffle only the anchor hashes to find repeated anchors. Most text has none.
2. Group the segments of those anchors by anchor. Each task builds a suffix index over a few
   megabytes of segments at a time and extracts the maximal repeats.
3. Join the spans back to their documents. Steps 2 and 3 share one shuffle of the document text.

An anchor shared by too many documents is skewed (``is_crowded``). Its segments are salted by
``cell``, a bucket of a few megabytes of documents, and cross-cell repeats are found from each
cell's first occurrences. This is enough to determine which spans to remove. Maximality depends on
all occurrences of a repeat, so listing the repeats of skewed anchors requires a Spark aggregation
over their distinct segments from all cells.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    lit,
    md5,
    pmod,
    size,
    struct,
    unhex,
    when,
)

from statloom.llm.anchors import expected_segments
from statloom.llm.batches import map_batches, map_groups, materialize
from statloom.llm.documents import (
    doc_key,
    doc_order,
    total_text_bytes,
    text_or_empty,
    wrap_rows,
)
from statloom.llm.ragged import Ragged
from statloom.llm.repeated import find_repeated_keys
from statloom.llm.segments import RepeatSearch, merge_spans_by_row
from statloom.operators.joins import attach, join
from statloom.settings import SHUFFLE_PARTITIONS, TASK_ROWS

SPANS_TYPE = "array<struct<start: long, end: long>>"

_POSITION_SCHEMA = "doc_id long, doc_key long, start long"
_SEGMENT_SCHEMA = "key long, text binary, doc_id long, doc_key long, starts array<int>"
_PREFIX_SCHEMA = (
    "repeat_id binary, segment binary, copies long, offset long, before long"
)
_MIN_SKEW_THRESHOLD = 1024
_CELL_BYTES = 2**22
_CELL_GROUPS = 4096


def find_repeat_occurrences(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return one row per repeat occurrence: ``repeat_id, doc_id, start, length, is_first``."""
    _, segments, cross_cell_windows = _find_candidates(
        docs, search, f"{_SEGMENT_SCHEMA}, is_crowded boolean"
    )
    schema = f"repeat_id binary, {_POSITION_SCHEMA}, length long, is_first boolean"
    if cross_cell_windows is None:
        return map_groups(segments, "key", search.all_occurrences, schema).drop(
            "doc_key"
        )
    segments = materialize(segments)
    occurrences = map_groups(
        segments.where(~col("is_crowded")), "key", search.all_occurrences, schema
    )
    skewed_occurrences = _find_skewed_occurrences(segments.where("is_crowded"), search)
    return occurrences.unionByName(skewed_occurrences).drop("doc_key")


def with_repeated_spans(
    docs: DataFrame, search: RepeatSearch, keep_first: bool
) -> DataFrame:
    """Return each document as ``row``, with its repeated ``spans``, which may overlap."""
    rows, segments, cross_cell_windows = _find_candidates(docs, search)
    find_spans = partial(search.covered_spans, keep_first=keep_first)
    spans = map_groups(segments, "key", find_spans, f"{_POSITION_SCHEMA}, length long")
    if cross_cell_windows is not None:
        cross_cell_spans = (
            cross_cell_windows.where(~col("is_first"))
            if keep_first
            else cross_cell_windows
        )
        spans = spans.unionByName(cross_cell_spans.select(*spans.columns))
    span = struct("doc_id", "start", (col("start") + col("length")).alias("end"))
    spans_by_key = spans.groupBy("doc_key").agg(collect_list(span).alias("spans"))
    doc_spans = F.filter("spans", lambda span: span["doc_id"].eqNullSafe(col("doc_id")))
    return rows.join(spans_by_key, "doc_key", "left").select(
        "row", doc_spans.alias("spans")
    )


class SpanCoverage:
    """Merged ``spans`` for a batch of documents whose symbols are delimited by ``offsets``."""

    def __init__(self, spans: pa.ListArray, offsets: np.ndarray) -> None:
        starts = Ragged.of_lists(spans, "start")
        ends = Ragged.of_lists(spans, "end")
        self.docs, starts, ends = merge_spans_by_row(
            starts.owners(), starts.values, ends.values
        )
        self.starts, self.ends = starts + offsets[self.docs], ends + offsets[self.docs]
        self.totals = np.bincount(self.docs, ends - starts, len(spans)).astype(np.int64)
        list_offsets = np.searchsorted(self.docs, np.arange(len(offsets))).astype(
            np.int32
        )
        merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        self.lists = pa.ListArray.from_arrays(list_offsets, merged)


def _find_candidates(
    docs: DataFrame, search: RepeatSearch, schema: str = _SEGMENT_SCHEMA
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the repartitioned documents, segments to index, and any cross-cell repeats."""
    total_bytes = total_text_bytes(docs)
    num_partitions = SHUFFLE_PARTITIONS.get(docs.sparkSession)
    expected_count = expected_segments(
        total_bytes // search.read.typical_bytes, search.window
    )
    texts = docs.select(doc_key().alias("owner"), text_or_empty())
    anchors = materialize(find_repeated_keys(texts, search.anchors, expected_count))
    skewed_anchors = materialize(_find_skewed_anchors(anchors, num_partitions))
    flagged_anchors = join(anchors, skewed_anchors, ["key"], "left", unique=True)
    anchors_by_doc = flagged_anchors.groupBy(col("owner").alias("doc_key")).agg(
        collect_list("key").alias("anchors"),
        collect_list(when(col("is_crowded"), col("key"))).alias("crowded"),
    )
    rows = wrap_rows(docs).repartition("doc_key")
    candidates = rows.join(anchors_by_doc, "doc_key").withColumn(
        "cell", _cell(total_bytes, num_partitions)
    )
    segments = map_batches(candidates, search.segment_rows, schema)
    if skewed_anchors.isEmpty():
        return rows, segments, None
    first_windows = map_batches(
        candidates.where(size("crowded") > 0),
        search.first_windows,
        f"repeat_id binary, {_POSITION_SCHEMA}",
    )
    return rows, segments, _find_repeated_windows(first_windows, search.window)


def _find_skewed_anchors(anchors: DataFrame, num_partitions: int) -> DataFrame:
    """Return anchors whose row count exceeds the average partition size or the per-task limit."""
    avg_partition_rows = anchors.count() // num_partitions
    threshold = min(
        TASK_ROWS.get(anchors.sparkSession),
        max(_MIN_SKEW_THRESHOLD, avg_partition_rows),
    )
    counts = anchors.groupBy("key").count()
    return counts.where(col("count") > threshold).select(
        "key", lit(True).alias("is_crowded")
    )


def _cell(total_bytes: int, num_partitions: int) -> Column:
    """Bucket by key range within each shuffle partition, so a cell's documents are co-located."""
    cells_per_partition = math.ceil((total_bytes + 1) / num_partitions / _CELL_BYTES)
    local_cell = floor((col("doc_key") / 2.0**64 + 0.5) * cells_per_partition)
    return (
        pmod(F.hash("doc_key"), lit(num_partitions)).cast("long") * cells_per_partition
        + local_cell
    )


def _find_skewed_occurrences(segments: DataFrame, search: RepeatSearch) -> DataFrame:
    """Find repeats in the deduplicated segments, then join them back to every segment copy."""
    hashed = segments.withColumn("segment", unhex(md5("text")))
    copies = hashed.select(
        "segment", "doc_id", "doc_key", explode("starts").alias("start")
    )
    copies = materialize(copies.distinct())
    counts = copies.groupBy("segment").agg(count("*").alias("copies"))
    deduped = materialize(
        hashed.select("segment", "text").distinct().join(counts, "segment")
    )
    matches = join(
        copies, materialize(_find_maximal_prefixes(deduped, search)), ["segment"]
    ).drop("segment")
    matches = materialize(
        matches.withColumn("start", col("start") + col("offset")).drop("offset")
    )
    position = struct(doc_order(), "start")
    first_positions = matches.groupBy("repeat_id").agg(F.min(position).alias("first"))
    flagged = attach(matches, first_positions, ["repeat_id"]).withColumn(
        "is_first", position == col("first")
    )
    return flagged.drop("first")


def _find_maximal_prefixes(segments: DataFrame, search: RepeatSearch) -> DataFrame:
    """Locate maximal repeats in distinct segments without loading a whole anchor into one task.

    A repeat is maximal if it is both left- and right-diverse. Its first window must then be
    left-diverse, so only suffixes that start with such a window are expanded to their full length.
    """
    windows = map_batches(segments, search.prefixes, _PREFIX_SCHEMA)
    suffixes = _filter_diverse(windows, _is_diverse("before")).groupBy("segment")
    candidates = segments.join(
        suffixes.agg(collect_list("offset").alias("offsets")), "segment"
    )
    prefixes = map_batches(
        materialize(candidates),
        search.prefixes,
        f"{_PREFIX_SCHEMA}, length long, after long",
    )
    maximal = _filter_diverse(prefixes, _is_diverse("before") & _is_diverse("after"))
    return maximal.select("repeat_id", "segment", "offset", "length")


def _filter_diverse(prefixes: DataFrame, condition: Column) -> DataFrame:
    """Keep rows whose substring occurs more than once and meets the aggregate ``condition``."""
    substrings = prefixes.groupBy("repeat_id").agg(
        ((F.sum("copies") > 1) & condition).alias("stays")
    )
    return attach(
        prefixes, substrings.where("stays").drop("stays"), ["repeat_id"], "left_semi"
    )


def _is_diverse(symbol_col: str) -> Column:
    """Test whether a group's symbols differ. A segment boundary (null) always counts as diverse."""
    return bool_or(isnull(symbol_col)) | (F.min(symbol_col) != F.max(symbol_col))


def _find_repeated_windows(first_windows: DataFrame, window: int) -> DataFrame:
    """Find repeated windows within salted groups, then across the groups' first occurrences."""
    position = struct(doc_order(), "start")
    salt = pmod("doc_key", lit(_CELL_GROUPS))
    rows = first_windows.withColumns({"first": position, "last": position})
    for partition_key in (salt, when(position != col("first"), salt)):
        window_spec = Window.partitionBy("repeat_id", partition_key)
        rows = rows.withColumns(
            {
                "first": F.min("first").over(window_spec),
                "last": F.max("last").over(window_spec),
            }
        )
    return rows.where(col("first") != col("last")).select(
        *first_windows.columns,
        lit(window).cast("long").alias("length"),
        (position == col("first")).alias("is_first"),
    )
