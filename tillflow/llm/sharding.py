"""Balanced, stable sharding using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring, and a key maps to the next node clockwise. Once a
shard reaches capacity, its overflow keys continue clockwise to the first shard with spare capacity.
Planning only needs the key count per arc, so the plan scales with the ring rather than the data.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import unique_column_name
from tillflow.llm.dealing import LabelRun, RangePartitionedRows


class HashRing:
    """A 64-bit hash ring with virtual nodes. A shard's node positions do not depend on other shards."""

    def __init__(self, n_shards: int, virtual_nodes: int):
        nodes = sorted(
            (xxhash.xxh3_64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        )
        self.points, self.owners = zip(*nodes)

    def arc(self, position: Column) -> Column:
        """Return a position's arc index: the number of nodes before it. The last arc wraps to the first node."""
        points = np.array(self.points)

        @F.arrow_udf("bigint")
        def find_arc_indices(positions: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(points, positions.to_numpy()))

        return find_arc_indices(position)

    def fill(
        self, arc_sizes: Mapping[int, int], capacities: list[int]
    ) -> list[LabelRun]:
        """Assign shards and slots to all keys in ring order. A shard's own keys take priority over overflow."""
        unassigned = dict(sorted(arc_sizes.items()))
        runs: dict[int, list[LabelRun]] = {arc: [] for arc in unassigned}
        loads = [0] * len(capacities)

        def assign_to_node(arc: int, node_idx: int) -> None:
            shard = self.owners[node_idx % len(self.owners)]
            if n_assigned := min(unassigned[arc], capacities[shard] - loads[shard]):
                runs[arc].append(LabelRun(n_assigned, shard, loads[shard]))
                loads[shard] += n_assigned
                unassigned[arc] -= n_assigned

        for arc in unassigned:
            assign_to_node(arc, arc)
        for arc in unassigned:
            node_idx = arc
            while unassigned[arc]:
                node_idx += 1
                assign_to_node(arc, node_idx)
        return [run for arc_runs in runs.values() for run in arc_runs]


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    base_size, remainder = divmod(n_rows, n_shards)
    return [
        base_size + (shard < remainder) + math.floor(slack * base_size)
        for shard in range(n_shards)
    ]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "text",
    id_column: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    By default, shard row counts differ by at most one. ``slack`` lets a shard exceed its even share
    by that fraction, in exchange for fewer reassignments when rows or shards are added. Rows with the
    same ``key`` are co-located unless their shard fills up, in which case the highest IDs overflow.

    Null is treated as a regular key, null IDs sort first, and each duplicate row gets its own slot.
    Empty input returns an empty result. Other columns are passed through, so drop unneeded wide
    columns first. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if min(n_shards, virtual_nodes) < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack must not be negative"
        )
    ring = HashRing(n_shards, virtual_nodes)
    position_column = unique_column_name(df, "position")
    partitioned = RangePartitionedRows(
        df.withColumn(position_column, F.xxhash64(key)), [position_column, id_column]
    )
    arc_sizes = partitioned.counts(ring.arc(F.col(position_column)))
    runs = ring.fill(
        arc_sizes, _shard_capacities(sum(arc_sizes.values()), n_shards, slack)
    )
    assigned_df = partitioned.deal(runs, label="shard", number="slot")
    return assigned_df.withColumn("shard", F.col("shard").cast("int")).drop(
        position_column
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    The rows are already in ring order, so each task holds few arcs and no further shuffle is needed.
    """
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
