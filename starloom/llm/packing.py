"""Pack token pieces into as few fixed-length training sequences as possible, using minimum bin slack."""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import to_list_array, byte_view
from starloom.llm.tasks import Columns, map_partitions
from starloom.llm.tokens import ID_TYPE
from starloom.llm.workspace import workspace
from starloom.operators.frames import aggregate, with_columns, project
from starloom.operators.numbering import add_sequential_id
from starloom.sources.scratch import stage

# Number of longest pieces used to seed each bin. One candidate plan is built per value.
_SEED_PIECES = (0, 1, 2)
_RUN_SCHEMA = pa.schema(
    dict.fromkeys(
        ("length", "first_number", "first_sequence", "per_sequence", "offset"),
        pa.int64(),
    )
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Each piece must have a `length` from 1 to `capacity`. The packing plan is computed from the
    length histogram, which has at most `capacity` rows regardless of corpus size. Pieces are then
    numbered in length order across the cluster, and each number maps to a position in the plan.
    The result is as tight as packing all pieces on a single machine.

    Pieces of equal length are ordered by content hash, and each duplicate row gets its own position.
    Existing `sequence_id` and `offset` columns are replaced; other columns are preserved, including
    nulls. Empty input returns no rows. Raises ValueError for a null or out-of-range length.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    with workspace(spark, "packed") as materialize:
        hashed = project(
            pieces,
            length="bigint(length)",
            draw="xxhash64(to_json(struct(*)))",
            piece="struct(*)",
        )
        hashed = stage(hashed, "pieces")
        valid_length_expr = f"IF(length BETWEEN 1 AND {capacity:d}, length, NULL)"
        histogram = dict(
            aggregate(
                project(hashed, length=valid_length_expr), ["length"], pieces="count(*)"
            ).collect()
        )
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
            )
        runs = spark.createDataFrame(
            pa.Table.from_pylist(list(_plan_runs(histogram, capacity)), _RUN_SCHEMA)
        )
        plan = aggregate(
            runs,
            ["length"],
            runs=f"sort_array(collect_list(struct({', '.join(_RUN_SCHEMA.names)})))",
        )
        numbered = add_sequential_id(hashed, ["length", "draw"], "number").join(
            F.broadcast(plan), "length"
        )
        assigned = with_columns(
            numbered,
            run="element_at(filter(runs, run -> run.first_number <= number), -1)",
        )
        return materialize(
            project(
                assigned,
                "piece.*",
                sequence_id="run.first_sequence + (number - run.first_number) DIV run.per_sequence",
                offset="run.offset + (number - run.first_number) % run.per_sequence * length",
            )
        )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `token_pieces` into one row per sequence: sequence_id, input_ids, doc_ids and offsets."""

    def concat_token_ids(batch: pa.RecordBatch) -> Columns:
        id_bytes, byte_offsets = byte_view(batch["ids"].flatten())
        piece_offsets = batch["ids"].offsets.to_numpy()
        lengths = (
            np.diff(byte_offsets[piece_offsets - piece_offsets[0]]) // ID_TYPE.itemsize
        )
        return dict(
            zip(batch.schema.names, batch.columns),
            input_ids=to_list_array(id_bytes.view(ID_TYPE), lengths),
        )

    sequences = aggregate(
        packed,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(`offset`, doc_id, ids)))",
    )
    return map_partitions(
        project(
            sequences,
            "sequence_id",
            doc_ids="pieces.doc_id",
            offsets="pieces.offset",
            ids="pieces.ids",
        ),
        lambda batches: map(concat_token_ids, batches),
        "sequence_id long, input_ids array<int>, doc_ids array<long>, offsets array<long>",
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter[int], int]]:
    """Return a packing plan as (length combination, bin count) pairs.

    Pure minimum bin slack can use up short pieces early and leave long ones in underfilled bins.
    Seeding each bin with the longest remaining piece (Fleszar and Hindi, 2002) often avoids that.
    Adding the longest piece that still fits also consumes pieces over a third of the capacity, which
    would otherwise end up in underfilled pairs. The plan with the fewest bins is returned.
    """
    plans = [
        list(_fill_bins(Counter(histogram), capacity, seed_pieces))
        for seed_pieces in _SEED_PIECES
    ]
    return min(plans, key=lambda plan: sum(n_bins for _, n_bins in plan))


def _fill_bins(
    remaining: Counter[int], capacity: int, seed_pieces: int
) -> Iterator[tuple[Counter[int], int]]:
    """Greedily yield the fullest combination and its bin count. It stays the fullest until a length runs out."""
    while remaining:
        seed = _pick_longest_fitting(remaining, capacity, seed_pieces)
        combination = seed + find_min_slack_combination(
            remaining - seed, capacity - sum(seed.elements())
        )
        n_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        yield combination, n_bins
        remaining -= Counter(
            {length: count * n_bins for length, count in combination.items()}
        )


def _pick_longest_fitting(
    available: Mapping[int, int], free_space: int, max_pieces: int
) -> Counter[int]:
    """Select up to `max_pieces` lengths, each time taking the longest that fits the remaining space."""
    selected: Counter[int] = Counter()
    for _ in range(max_pieces):
        if candidates := [
            length
            for length, count in available.items()
            if length <= free_space and count > selected[length]
        ]:
            selected[longest := max(candidates)] += 1
            free_space -= longest
    return selected


def find_min_slack_combination(
    available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the combination of lengths that minimizes one bin's slack, preferring longer pieces on ties.

    Solves subset sum with bitsets: bit s is set if a subset of the lengths seen so far sums to s.
    Short pieces are used last because only they can fill the gaps in later bins.
    """
    lengths = sorted(length for length in available if length <= capacity)
    capacity_mask = (2 << capacity) - 1
    reachable = [1]
    for length in lengths:
        sums = reachable[-1]
        remaining = min(available[length], capacity // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            sums |= (sums << chunk_size * length) & capacity_mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
        reachable.append(sums)
    target_sum = reachable.pop().bit_length() - 1
    combination: Counter[int] = Counter()
    for length, shorter_sums in zip(reversed(lengths), reversed(reachable)):
        count = min(available[length], target_sum // length)
        while count and not shorter_sums >> (target_sum - count * length) & 1:
            count -= 1
        if count:
            combination[length] = count
            target_sum -= count * length
    return combination


def _plan_runs(histogram: Mapping[int, int], capacity: int) -> Iterator[dict[str, int]]:
    """Yield runs that map consecutive piece numbers of one length to consecutive sequence IDs.

    Every combination at least halves the remaining count of some length and leaves that count below
    `capacity`, so the plan size depends only on `capacity`.
    """
    lengths = sorted(histogram)
    next_number = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    next_sequence = 0
    for combination, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in combination.items():
            yield dict(
                zip(
                    _RUN_SCHEMA.names,
                    (length, next_number[length], next_sequence, count, offset),
                )
            )
            next_number[length] += count * n_bins
            offset += count * length
        next_sequence += n_bins
