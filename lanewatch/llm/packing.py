"""Pack document pieces into as few training sequences as possible without truncation (Ding et al., 2024).

Packing uses only the piece lengths. These are hash-partitioned into batches of bounded size, so each batch is a
representative sample of the corpus with enough short pieces to fill gaps. Each batch is then packed by bin
completion. Batching costs at most one partially filled sequence per batch.
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.bin_completion import pack_by_bin_completion
from lanewatch.llm.steps import get_shuffle_partitions, low_disk_usage
from lanewatch.plans.scratch import materialize_and_observe


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    batch_pieces: int = 32_768,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` so that sequences have no gaps and fit within `capacity`.

    Each batch contains about `batch_pieces` pieces. Its search stops at a proven optimum or after `steps_per_piece`
    steps per piece, and never produces more sequences than best-fit-decreasing.

    Every row is assigned exactly once, with duplicate rows treated as separate pieces. Raises `ValueError` if any
    `length` is null or outside [1, `capacity`]. Existing `sequence_id` and `offset` columns are overwritten and all
    other columns are preserved. Empty input returns no rows.
    """
    length = F.col("length")
    indexed_pieces = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        length.cast("long"),
        F.monotonically_increasing_id().alias("number"),
    )
    with low_disk_usage(pieces.sparkSession):
        indexed_pieces, counts = materialize_and_observe(
            indexed_pieces,
            all=F.count("*"),
            fitting=F.count_if(length.between(1, capacity)),
        )
    if counts["fitting"] < counts["all"]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    def pack_batch(batch: pa.Table) -> pa.Table:
        return _place(batch.sort_by("number"), capacity, steps_per_piece * len(batch))

    n_batches = max(math.ceil(counts["all"] / batch_pieces), 1)
    lengths = indexed_pieces.select(
        "number",
        "length",
        F.pmod(F.xxhash64("number"), F.lit(n_batches)).alias("batch"),
    )
    # Repartition explicitly: the data is so small that Spark would otherwise coalesce all batches into a few tasks.
    lengths = lengths.repartition(
        min(n_batches, get_shuffle_partitions(pieces.sparkSession)), "batch"
    )
    assignments = lengths.groupBy("batch").applyInArrow(
        pack_batch, "number long, sequence_id long, offset long"
    )
    return indexed_pieces.join(assignments, "number").select(
        "row.*", "sequence_id", "offset"
    )


def _place(batch: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Pack one batch. Each `sequence_id` is the `number` of its first piece, which is unique across batches."""
    lengths = batch["length"].to_pylist()
    ids_by_length = defaultdict(list)
    assignments = []
    for piece_id, length in zip(batch["number"].to_pylist(), lengths, strict=True):
        ids_by_length[length].append(piece_id)
    for bin_lengths in pack_by_bin_completion(lengths, capacity, max_steps):
        sequence_id = ids_by_length[bin_lengths[0]][-1]
        offset = 0
        for length in bin_lengths:
            assignments.append(
                {
                    "number": ids_by_length[length].pop(),
                    "sequence_id": sequence_id,
                    "offset": offset,
                }
            )
            offset += length
    return pa.Table.from_pylist(assignments)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into `ids`, `doc_ids` and `offsets` for each `sequence_id`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
