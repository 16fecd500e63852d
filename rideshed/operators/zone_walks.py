"""Per-zone shortest walks: runs vectorized Bellman-Ford inside one task, for a batch of sources at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from rideshed.functions.arrays import distinct, find_first_indices, expand_ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_BATCH = 2**22


class _Footpaths:
    """A zone's footpaths, with nodes indexed in name order. A *cell* is a flattened (source, node) index."""

    def __init__(self, footpaths: pa.RecordBatch, *extra_nodes: pa.Array):
        steps = footpaths["steps"].flatten()
        degrees = footpaths["steps"].value_lengths().to_numpy()
        self.names = pc.unique(
            pa.concat_arrays([footpaths["node"], steps.field("head"), *extra_nodes])
        ).sort()
        self._head = find_first_indices(self.names, steps.field("head"))
        self._cost = steps.field("step").to_numpy() // 2
        self._bounds = np.zeros((2, len(self.names)), np.int64)
        self._bounds[:, find_first_indices(self.names, footpaths["node"])] = np.cumsum(
            degrees
        ) - degrees, np.cumsum(degrees)

    def step(
        self, cells: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tail cell, head cell and candidate cost at the head for every outgoing edge of ``cells``."""
        nodes = cells % len(self.names)
        input_idx, edge = expand_ranges(*self._bounds[:, nodes])
        return (
            cells[input_idx],
            (cells - nodes)[input_idx] + self._head[edge],
            costs[cells][input_idx] + self._cost[edge],
        )

    def search(
        self, sources: np.ndarray, limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch of sources, its sorted cells within the limit, and the costs of all its cells."""
        n_nodes = max(len(self.names), 1)
        batch_size = max(min(CELLS_PER_BATCH // n_nodes, len(sources)), 1)
        costs = np.full(batch_size * n_nodes, limit + 1)
        for offset in range(0, len(sources), batch_size):
            batch = sources[offset : offset + batch_size]
            frontiers = [np.arange(len(batch)) * n_nodes + batch]
            costs[frontiers[0]] = 0
            while len(frontiers[-1]):
                _, cells, candidate_costs = self.step(frontiers[-1], costs)
                improved = candidate_costs < costs[cells]
                np.minimum.at(costs, cells[improved], candidate_costs[improved])
                frontiers.append(distinct(cells[improved]))
            reached = distinct(np.concatenate(frontiers))
            yield batch, reached, costs
            costs[reached] = limit + 1


def walk_times(
    limit: int,
    starts: pa.RecordBatch,
    footpaths: pa.RecordBatch,
    ends: pa.RecordBatch | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the shortest walk times within the limit from ``starts`` to all nodes, or only to ``ends`` if given."""
    network = _Footpaths(footpaths, starts["node_id"])
    names = network.names
    is_target = (
        np.full(len(names), True)
        if ends is None
        else find_first_indices(ends["node"].drop_null(), names) >= 0
    )
    for batch, cells, costs in network.search(
        find_first_indices(names, starts["node_id"]), limit
    ):
        cells = cells[is_target[cells % len(names)]]
        source, node = np.divmod(cells, len(names))
        yield pa.record_batch(
            {
                "source": names.take(batch[source]),
                "node": names.take(node),
                "walk_s": costs[cells],
            }
        )


def walk_edges(
    limit: int, walks: pa.RecordBatch, footpaths: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Expand each walk into one row per edge of its path. ``footpaths`` must be reversed and have positive costs."""
    network = _Footpaths(footpaths, walks["from_node"], walks["to_node"])
    names, n_nodes = network.names, len(network.names)
    start = find_first_indices(names, walks["from_node"])
    end = find_first_indices(names, walks["to_node"])
    for batch, cells, costs in network.search(distinct(end), limit):
        tails, heads, candidate_costs = network.step(cells, costs)
        on_shortest_path = (candidate_costs == costs[heads]) & (
            candidate_costs <= limit
        )
        next_hop = np.full(len(cells), len(costs))
        np.minimum.at(
            next_hop,
            np.searchsorted(cells, heads[on_shortest_path]),
            tails[on_shortest_path],
        )

        rows = np.flatnonzero((end >= batch[0]) & (end <= batch[-1]))
        current = np.searchsorted(batch, end[rows]) * n_nodes + start[rows]
        while (active := (costs[current] > 0) & (costs[current] <= limit)).any():
            rows, previous = rows[active], current[active]
            current = next_hop[np.searchsorted(cells, previous)]
            edge_cols = {
                "from_node": names.take(previous % n_nodes),
                "to_node": names.take(current % n_nodes),
            }
            passthrough_cols = {
                name: walks[name].take(rows)
                for name in walks.column_names
                if name not in edge_cols
            }
            yield pa.record_batch(passthrough_cols | edge_cols)
