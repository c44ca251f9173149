"""Bin packing of chunks into as few training sequences as possible, with an optimality bound.

Chunks are hashed into bounded-size partitions, and each is packed by best-fit decreasing. A lower
bound from dual feasible functions (Fekete and Schepers, "New classes of fast lower bounds for bin
packing problems", 2001; Carlier et al., 2007) then either proves a partition's sequence count
optimal or leaves an optimality gap. Underfilled sequences from partitions with a gap are
repartitioned and repacked, and the new packing is kept only if it uses fewer sequences.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)

from wardflow.llm.frames import pack_row_struct, unpack_row_struct
from wardflow.operators.unions import concatenate
from wardflow.sources.workspace import materialize

_PLACEMENT_SCHEMA = (
    "key long, length long, sequence long, offset long, filled long, gap long"
)
_LARGEST_STEP = 20


def pack_pieces(
    chunks: DataFrame,
    capacity: int = 1024,
    chunks_per_partition: int = 50_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Add `sequence_id`, `offset` and `gap` to chunks with a `length` between 1 and `capacity`.

    Chunks in a sequence are contiguous from offset 0. `gap` is the number of sequences by which
    the chunk's partition exceeds its lower bound; it is 0 where the packing is proven optimal,
    including for every full sequence. Repacking stops when no gap remains, when a round saves no
    sequences, or after `max_repack_rounds`.

    Every row, including duplicates, is placed once, and only lengths are shuffled during packing.
    Empty input gives an empty result, an out-of-range length raises an error, and input columns
    that share an output column's name are overwritten.
    """
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    length = valid_length.otherwise(
        raise_error(f"a piece must have 1 to {capacity} tokens")
    )
    rows = materialize(
        pack_row_struct(chunks, key=monotonically_increasing_id(), length=length)
    )
    needs_repack = (col("gap") > 0) & (col("filled") < capacity)

    pending = rows.filter(col("length") < capacity).selectExpr(
        "key", "length", "key AS sequence"
    )
    n_pending, placements = pending.count(), []
    n_sequences = n_pending
    for round_index in range(max_repack_rounds + 1):
        partition = pmod(
            xxhash64("sequence", lit(round_index)),
            n_pending // chunks_per_partition + 1,
        )
        packed = materialize(
            pending.withColumn("partition", partition)
            .groupBy("partition")
            .applyInArrow(
                lambda table: _pack_partition(table, capacity), _PLACEMENT_SCHEMA
            )
        )
        stats = _collect_packing_stats(packed.withColumn("unsettled", needs_repack))
        if (
            not stats.waiting
            or stats.sequences == n_sequences
            or round_index == max_repack_rounds
        ):
            placements.append(packed)
            break
        placements.append(packed.filter(~needs_repack))
        pending = packed.filter(needs_repack)
        n_pending = stats.waiting
        n_sequences = stats.unfilled

    return unpack_row_struct(
        rows.join(concatenate(*placements), "key", "left"),
        sequence_id=coalesce("sequence", "key"),
        offset=coalesce("offset", lit(0)),
        gap=when(needs_repack, col("gap")).otherwise(0),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per packed sequence, with its `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items longest first into the fullest bin they fit."""
    bins, n_bins = np.empty(len(lengths), np.int64), 0
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function maps sizes so that any items that fit a bin still fit the mapped bin.
    The mapped total divided by the mapped capacity is then a lower bound. The result is the
    tightest bound across three families of such functions.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    sizes, counts = np.append(sizes, capacity), np.append(counts, 0)

    def compute_bound(mapped_sizes: np.ndarray) -> int:
        return -(-int(mapped_sizes @ counts) // int(mapped_sizes[-1]))

    best = compute_bound(sizes)
    for k in range(1, capacity // 2 + 1):
        thresholded_sizes = np.where(
            sizes > capacity - k, capacity, np.where(sizes < k, 0, sizes)
        )
        quantized_sizes = np.select(
            [2 * sizes > capacity, 2 * sizes == capacity],
            [2 * (capacity // k - (capacity - sizes) // k), capacity // k],
            2 * (sizes // k),
        )
        best = max(
            best, compute_bound(thresholded_sizes), compute_bound(quantized_sizes)
        )
    for k in range(1, _LARGEST_STEP + 1):
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        best = max(
            best,
            compute_bound(np.where(remainder == 0, k * sizes, quotient * capacity)),
        )
    return best


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences, identifying each by its first chunk's unique key."""
    table = table.sort_by("key")
    keys, lengths, sequence_ids = (
        table[name].to_numpy() for name in ("key", "length", "sequence")
    )
    current_bins = np.unique(sequence_ids, return_inverse=True)[1]
    bins = min(current_bins, best_fit_decreasing(lengths, capacity), key=np.max)
    order = np.argsort(bins, kind="stable")
    keys = keys[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = np.unique(bins, return_index=True)[1]
    prefix_sums = np.cumsum(lengths) - lengths
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "sequence": keys[bin_starts][bins],
            "offset": prefix_sums - prefix_sums[bin_starts][bins],
            "filled": np.add.reduceat(lengths, bin_starts)[bins],
            "gap": np.full(len(keys), len(bin_starts) - lower_bound(lengths, capacity)),
        }
    )


def _collect_packing_stats(packed: DataFrame) -> Row:
    return packed.selectExpr(
        "count_if(offset = 0) AS sequences",
        "count_if(unsettled AND offset = 0) AS unfilled",
        "count_if(unsettled) AS waiting",
    ).first()
