"""Commit a large micro-batch in chunks with a bounded row count.

A file source gives no row ordering guarantee across files, so a stream must read all new files in one batch. To keep
commits small, the batch is split by `seq` after it has been read.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.plans.ordered import ordered_scan, running_count
from lanewatch.plans.scratch import (
    materialize,
    materialize_and_observe,
    temporary_scratch,
)
from lanewatch.sources.folders import Folder

BatchWriter = Callable[[DataFrame, int], None]

_UNLIMITED = 2**62


def make_chunked_writer(
    write_chunk: BatchWriter, checkpoint: str, max_rows: int | None
) -> BatchWriter:
    """Return a batch writer that passes ordered chunks to `write_chunk`, with consecutive commit IDs from 0.

    Before each write, marker folders in the checkpoint record the chunk size and commit ID. After a crash, the
    unfinished chunk is replayed with the same rows and ID, even if `max_rows` has been changed or removed.
    """

    @temporary_scratch()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_log, unchunked_marker = (
            Folder(batch_df.sparkSession, checkpoint) / name
            for name in ("parts", "uncut")
        )
        if max_rows is None and not commit_log.exists():
            unchunked_marker.create()
            write_chunk(batch_df, batch_id)
            return
        # The first batch after a limit is introduced may already have been written without chunking.
        was_unchunked = unchunked_marker.exists() and not commit_log.exists()
        batch_log = commit_log / f"batch={batch_id}"
        (chunk_size,) = batch_log.numbers("rows") or [
            _UNLIMITED if was_unchunked else max_rows or _UNLIMITED
        ]
        (batch_log / f"rows={chunk_size}").create()
        start_commit_id = (
            max(
                (commit_log / f"batch={batch_id - 1}").numbers("commit"),
                default=batch_id - 1,
            )
            + 1
        )

        # A feature and its alert share a seq, so the topic breaks ties.
        keyed_df = materialize(
            batch_df.withColumns({"_log": F.lit(0), "_tie": F.xxhash64("topic")})
        )
        ranked_df = ordered_scan(
            keyed_df, ["_log"], ["seq", "_tie"], _row=running_count()
        )
        ranked_df, metrics = materialize_and_observe(ranked_df, rows=F.count("*"))
        end_commit_id = start_commit_id + max(
            math.ceil(metrics["rows"] / chunk_size), 1
        )
        for commit_id in range(
            max(batch_log.numbers("commit"), default=start_commit_id), end_commit_id
        ):
            (batch_log / f"commit={commit_id}").create()
            offset = (commit_id - start_commit_id) * chunk_size
            write_chunk(
                ranked_df.filter(
                    F.col("_row").between(offset + 1, offset + chunk_size)
                ).select(*batch_df.columns),
                commit_id,
            )

    return write_batch
