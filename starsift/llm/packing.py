"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Pieces of equal length are interchangeable, so best-fit decreasing needs only a histogram of
lengths. It produces a short list of placement runs, and each piece is assigned to a run by its rank
among pieces of the same length. The result is equivalent to packing the whole corpus sequentially,
and avoids the partially filled sequences that packing each shard separately would leave.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from starsift.functions.literals import complex_literal
from starsift.llm.arrays import chunk_rows, to_binary
from starsift.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    get_shuffle_partitions,
    text_batches,
)
from starsift.llm.tokens import ENCODE_BATCH_BYTES, TokenEncoder
from starsift.runtime import cut_lineage, create_small_dataframe

SEQUENCE_LENGTH = 2048

# Groups are hash-partitioned, so they must be small to limit skew from hash collisions.
GROUPS_PER_PARTITION = 4

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class PlacementRun(NamedTuple):
    """A run of equal-length ``pieces`` assigned to consecutive sequences, ``per_bin`` to each."""

    length: int
    first_rank: int
    pieces: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of equally filled bins (sequences), indexed by remaining capacity in a segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of bins with the least free space that fits ``length``, in logarithmic time."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PlacementRun]:
    """Assign ``histogram[length]`` pieces of each length to bins, longest first.

    A bin that receives a piece remains the best fit for that length until no more fit, so
    equal-length pieces are placed in bulk. Each length creates only a few new bin ranges, and a bin
    holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so the bound on the number of runs
    depends only on the capacity.
    """
    open_bins = OpenBins(capacity)
    runs = []
    n_bins = 0
    for length in sorted(histogram, reverse=True):
        n_placed = 0
        while n_remaining := histogram[length] - n_placed:
            best_fit = open_bins.take_tightest(length)
            free_space = best_fit[0] if best_fit else capacity
            per_bin = min(free_space // length, n_remaining)
            bins = (
                best_fit[1]
                if best_fit
                else range(n_bins, n_bins + n_remaining // per_bin)
            )
            used_bins = bins[: n_remaining // per_bin]
            open_bins.add(free_space, bins[len(used_bins) :])
            open_bins.add(free_space - per_bin * length, used_bins)
            runs.append(
                PlacementRun(
                    length,
                    n_placed,
                    len(used_bins) * per_bin,
                    used_bins[0],
                    per_bin,
                    capacity - free_space,
                )
            )
            n_placed = n_placed + runs[-1].pieces
            n_bins = max(n_bins, used_bins.stop)
    return runs


def tokenize_and_split(
    docs: DataFrame, encoder: TokenEncoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each document in full, splitting only those longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields one piece containing only the end
    token. Rows with null or duplicate ids are processed normally, and other columns are dropped.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def split_batches(batches: Batches) -> Iterator[Columns]:
        for batch in text_batches(batches, ENCODE_BATCH_BYTES):
            token_ids, doc_offsets = broadcast_encoder.value.encode(batch["text"])
            piece_offsets, doc_idx = chunk_rows(doc_offsets, capacity)
            starts = piece_offsets[:-1] - doc_offsets[doc_idx]
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": starts // capacity,
                "start": starts,
                "length": np.diff(piece_offsets),
                "ids": to_binary(token_ids, piece_offsets),
            }

    return map_batches(select_id_and_text(docs), split_batches, PIECE_SCHEMA)


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack rows by ``length``, adding a 0-based ``sequence_id`` and a contiguous ``offset``.

    Rows are shuffled once, and frequent lengths are salted across tasks to avoid skew. Duplicate
    rows are packed separately, and ties in length are broken by input order. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns
    an empty result. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces_df.sparkSession
    indexed_df = cut_lineage(
        pieces_df.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            when(col("length").between(1, capacity), col("length")).alias("length"),
            monotonically_increasing_id().alias("position"),
        )
    )
    histogram = dict(indexed_df.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]:,} pieces have no length from 1 to {capacity}"
        )
    runs = [run._asdict() for run in best_fit_decreasing(histogram, capacity)]
    plan_df = create_small_dataframe(
        spark, runs, ", ".join(f"{field} long" for field in PlacementRun._fields)
    )

    index_in_run = col("rank") - col("first_rank")
    slot = index_in_run % col("per_bin")
    sequence_id = col("first_bin") + call_function("div", index_in_run, col("per_bin"))
    return (
        _rank_within_length(indexed_df, histogram, capacity)
        .join(broadcast(plan_df), "length")
        .filter((index_in_run >= 0) & (index_in_run < col("pieces")))
        .select(
            "row.*",
            sequence_id.alias("sequence_id"),
            (col("first_offset") + slot * col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(
    df: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a 0-based ``rank`` within each length by numbering the rows of salted groups.

    The number of groups is at most one per length plus ``GROUPS_PER_PARTITION`` per partition.
    """
    spark = df.sparkSession
    rows_per_group = (
        sum(histogram.values())
        // (GROUPS_PER_PARTITION * get_shuffle_partitions(spark))
        + 1
    )
    salt_counts = [
        histogram.get(length, 0) // rows_per_group + 1 for length in range(capacity + 1)
    ]
    salt = pmod(
        xxhash64("position"), complex_literal(salt_counts, "array<long>")[col("length")]
    )
    salted_df = df.withColumn("salt", salt)

    group_offsets = []
    running_counts = defaultdict(int)
    for length, salt_value, count in sorted(
        salted_df.groupBy("length", "salt").count().collect()
    ):
        group_offsets.append(
            {"length": length, "salt": salt_value, "before": running_counts[length]}
        )
        running_counts[length] += count
    group_offsets_df = create_small_dataframe(
        spark, group_offsets, "length long, salt long, before long"
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("position")
    )
    return salted_df.join(broadcast(group_offsets_df), ["length", "salt"]).withColumn(
        "rank", col("before") + row_number - 1
    )
