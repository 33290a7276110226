"""Exact substring deduplication: keep only the first occurrence of each passage in a corpus (Lee et al., 2022).

This does not need a full suffix array. Suffixes are radix-sorted on only their first `window` bytes, most
significant digit first, and the groups that remain tied are exactly the duplicate windows:

1. The first pass buckets all suffixes by their anchor (see `suffix_sort`) without shuffling text. A suffix whose run
   is the only one in its bucket has no duplicate outside that run, which resolves most of a corpus.
2. The remaining runs are shuffled to their buckets with their bytes, and sorted there eight bytes at a time.
3. The first occurrence in each group is joined back to its document. All other occurrences are removed.

Hashes only determine how suffixes are partitioned. Duplicates are detected by comparing bytes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.spans import complement_spans, let, span
from lanewatch.llm.steps import in_few_files, get_shuffle_partitions, low_disk_usage
from lanewatch.llm.suffix_sort import cut_runs, first_occurrences
from lanewatch.plans.columns import with_column_evaluated_once
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.scratch import IterationCheckpointer

_DOCUMENT_KEY = ["id", "digest"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_SPAN_SCHEMA = "id long, digest long, start int, end int"
_MAX_ID = 2**63 - 1
# A bucket is split when it exceeds half the average suffix count per task. That threshold is clamped to this range.
_MIN_BUCKET_LIMIT = 2**14
_MAX_BUCKET_LIMIT = 2**20


def remove_repeats(
    docs_df: DataFrame, window: int = 100, max_bucket: int = _MAX_BUCKET_LIMIT
) -> DataFrame:
    """Remove duplicate passages, returning each row's `doc_id`, `n_bytes`, `removed` byte spans and `kept` bytes.

    A UTF-8 byte of `text` is removed if it lies in a `window`-byte sequence that also starts earlier: in a document
    with a smaller `doc_id`, or at a lower offset in the same one. Windows may overlap but never span documents, and
    all are compared against the original input. `kept` is binary because a removal may split a character. No task
    sorts a bucket of more than `max_bucket` suffixes; this limit does not affect the result.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are ordered by hash;
    rows with the same id and text are treated as one document, and each gets its result. Other columns are ignored.
    Empty input returns no rows.
    """
    if window < 2:
        raise ValueError("the window must be at least two bytes")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    texts_df = docs_df.select(
        "doc_id",
        sort_key.alias("id"),
        F.xxhash64(content).alias("digest"),
        content.alias("bytes"),
    )
    with low_disk_usage(docs_df.sparkSession):
        repeats_df = _find_repeated_spans(texts_df, window, max_bucket)

    length = F.octet_length("bytes")
    byte_spans = F.transform(
        _or_empty("repeated"), lambda s: span(s["start"], s["end"] + window - 1)
    )
    kept_spans_df = with_column_evaluated_once(
        texts_df.join(repeats_df, _DOCUMENT_KEY, "left"),
        "kept",
        complement_spans(byte_spans, length),
    )
    return kept_spans_df.select(
        "doc_id",
        length.cast("long").alias("n_bytes"),
        complement_spans(F.col("kept"), length).alias("removed"),
        let(
            F.col("bytes"), lambda content: _concat_spans(content, F.col("kept"))
        ).alias("kept"),
    )


def _or_empty(column_name: str) -> Column:
    return F.coalesce(column_name, F.array())


def _slice_span(content: Column, byte_span: Column, extra_bytes: int = 0) -> Column:
    return F.substring(
        content,
        byte_span["start"] + 1,
        byte_span["end"] - byte_span["start"] + extra_bytes,
    )


def _concat_spans(content: Column, spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: _slice_span(content, s).cast("string")), ""
    ).cast("binary")


def _collect_spans_by_document(spans_df: DataFrame, output_col: str) -> DataFrame:
    return spans_df.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias(output_col)
    )


def _split_into_runs(
    segments_df: DataFrame, window: int, with_bytes: bool = False
) -> DataFrame:
    schema = f"{_SPAN_SCHEMA}, anchor long, {'bytes binary' if with_bytes else 'periodic boolean'}"
    return segments_df.select(*_POSITION_KEY, "bytes").mapInArrow(
        partial(cut_runs, window=window, with_bytes=with_bytes), schema
    )


def _find_repeated_spans(
    texts_df: DataFrame, window: int, max_bucket: int
) -> DataFrame:
    """Return the spans of suffixes whose window is a duplicate as `repeated`, for the documents that have any."""
    checkpointer = IterationCheckpointer()
    suffix_count = F.sum(F.col("end") - F.col("start"))
    unresolved_df, metrics = checkpointer.write(
        _find_unresolved_spans(texts_df, window),
        rows=F.count("*"),
        suffixes=suffix_count,
    )
    total_suffixes = metrics["suffixes"] or 0
    half_partition_size = total_suffixes // (
        2 * get_shuffle_partitions(texts_df.sparkSession)
    )
    limit = min(max(half_partition_size, _MIN_BUCKET_LIMIT), max_bucket)
    buckets_df = (
        _split_into_runs(unresolved_df, window)
        .groupBy("anchor")
        .agg(suffix_count.alias("suffixes"))
    )
    skewed_keys_df = broadcast_if_small(
        in_few_files(
            buckets_df.filter(F.col("suffixes") > limit).select("anchor"),
            total_suffixes // limit,
        )
    )

    runs_df = _split_into_runs(unresolved_df, window, with_bytes=True)
    sorted_df = (
        runs_df.join(skewed_keys_df, "anchor", "anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor", *_POSITION_KEY)
    )
    first_seen_df = sorted_df.mapInArrow(
        partial(first_occurrences, window=window), _SPAN_SCHEMA
    )
    if not skewed_keys_df.isEmpty():
        first_seen_df = first_seen_df.unionByName(
            _deduplicate_skewed_buckets(
                runs_df.join(skewed_keys_df, "anchor", "semi"), window
            )
        )

    joined_df = _collect_spans_by_document(unresolved_df, "unsettled").join(
        _collect_spans_by_document(first_seen_df, "firsts"), _DOCUMENT_KEY, "left"
    )
    end = F.element_at("unsettled", -1)["end"]
    repeated = complement_spans(
        F.sort_array(
            F.concat(complement_spans(F.col("unsettled"), end), _or_empty("firsts"))
        ),
        end,
    )
    return checkpointer.write(
        in_few_files(
            joined_df.select(*_DOCUMENT_KEY, repeated.alias("repeated")),
            metrics["rows"],
        )
    )[0]


def _find_unresolved_spans(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the spans of suffixes that anchors alone cannot prove unique, each with the bytes of its windows."""
    runs_df = _split_into_runs(texts_df.withColumn("start", F.lit(0)), window)
    run_aggs = (F.min(name).alias(name) for name in (*_POSITION_KEY, "end", "periodic"))
    unique_runs_df = (
        runs_df.groupBy("anchor")
        .agg(F.count("*").alias("runs"), *run_aggs)
        .filter("runs = 1 AND NOT periodic")
    )
    unresolved_spans = complement_spans(
        _or_empty("settled"), F.octet_length("bytes") - window + 1
    )

    def attach_bytes(content: Column) -> Column:
        return F.transform(
            unresolved_spans,
            lambda s: s.withField("bytes", _slice_span(content, s, window - 1)),
        )

    joined_df = texts_df.join(
        _collect_spans_by_document(unique_runs_df, "settled"), _DOCUMENT_KEY, "left"
    )
    return joined_df.select(*_DOCUMENT_KEY, F.inline(let(F.col("bytes"), attach_bytes)))


def _deduplicate_skewed_buckets(runs_df: DataFrame, window: int) -> DataFrame:
    """Find the first occurrences in buckets too large for one task by grouping on the whole window.

    Map-side aggregation reduces identical runs, and then identical windows, to their earliest before each shuffle.
    """

    def keep_first_occurrence(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("bytes")
            .agg(F.min(F.struct(*_POSITION_KEY)).alias("place"))
            .select("place.*", "bytes")
        )

    offset = F.col("shift")
    windows_df = keep_first_occurrence(runs_df).withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - window))
    )
    windows_df = windows_df.withColumns(
        {
            "start": F.col("start") + offset,
            "bytes": F.substring("bytes", offset + 1, window),
        }
    )
    return keep_first_occurrence(windows_df).select(
        *_POSITION_KEY, (F.col("start") + 1).alias("end")
    )
