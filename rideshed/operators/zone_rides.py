"""Per-zone journey search: runs the passes of ``journeys`` inside one task, for a batch of sources at a time.

An *outset* is a (source, start time, rank) tuple. Outsets are numbered by source and then best first, so a
label dominates another with the same source and stop if neither its outset nor its time is greater.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from rideshed.functions.arrays import (
    RangeLookup,
    flag_run_starts,
    distinct,
    exclusive_running_min,
    find_first_indices,
    expand_ranges,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LABELS_PER_BATCH = 40_000
SOURCES_PER_BATCH = 512
UNBOUNDED_TIME_RANGE = (-(2**60), 2**60)


class SearchRequest(NamedTuple):
    """The options and output ``columns`` of a ``journeys.JourneySearch``."""

    columns: list[str]
    cutoff_s: int
    horizon: Callable[[np.ndarray], np.ndarray] | None
    max_rides: int | None
    first_boardings: tuple[int, int] | None
    counts_as: Callable[[np.ndarray], np.ndarray] | None
    or_walk: bool


class _Labels(NamedTuple):
    """Labels as parallel arrays. ``trail`` holds (walk time, boarding event, alighting event) per label and ride."""

    outset: np.ndarray
    stop: np.ndarray
    at_s: np.ndarray
    trail: np.ndarray | None = None


def _numbers(table: pa.RecordBatch, column: str, fill_value: int = 0) -> np.ndarray:
    return table[column].cast(pa.int64()).fill_null(fill_value).to_numpy()


class _Zone:
    """A zone's tables with integer-encoded stops. Starts are sorted by source, stop events by run and sequence."""

    def __init__(
        self,
        starts: pa.RecordBatch,
        calls: pa.RecordBatch,
        transfers: pa.RecordBatch,
        ends: pa.RecordBatch,
    ):
        self.starts = starts.sort_by("source")
        self.ends = ends
        self.calls = calls = calls.sort_by([("run", "ascending"), ("seq", "ascending")])
        nodes = pc.unique(pa.concat_arrays([calls["node"], starts["node_id"]]))
        self.start_node = find_first_indices(nodes, self.starts["node_id"])
        self.stop = find_first_indices(nodes, calls["node"])
        self.source, self.rank = _numbers(self.starts, "source"), _numbers(
            self.starts, "rank"
        )
        self.tag = find_first_indices(calls["tag"], calls["tag"])
        self.without = np.full(len(starts), -1)
        if "without" in starts.column_names:
            self.without = find_first_indices(calls["tag"], self.starts["without"])

        self.latest_s = _numbers(calls, "arr_s").max(initial=0)
        self.arr_s = _numbers(calls, "arr_s", self.latest_s + 1)
        self.dep_s = _numbers(calls, "dep_s")
        self.departures = RangeLookup(
            self.stop, self.dep_s, np.asarray(calls["dep_s"].is_valid())
        )
        self.run = np.cumsum(flag_run_starts(_numbers(calls, "run")))
        seq_group = np.cumsum(flag_run_starts(self.run, _numbers(calls, "seq")))
        self.next_call = np.searchsorted(seq_group, seq_group, "right")
        # Offset times by run so the suffix minimum of arrivals is sorted across runs, even if times are out of order.
        self.run_offset = self.run * (self.latest_s + 2 - self.arr_s.min(initial=0))
        self.soonest = np.minimum.accumulate(
            np.append(self.run_offset + self.arr_s, UNBOUNDED_TIME_RANGE[1])[::-1]
        )[::-1]
        self.serves_the_rest = (
            self.soonest[self.next_call] >= self.run_offset + self.dep_s
        )

        origin = find_first_indices(nodes, transfers["node"])
        self.to_stop = find_first_indices(nodes, transfers["to_node"])
        self.transfer_s = _numbers(transfers, "walk_s")
        self.last_walk_s = _numbers(ends, "walk_s")
        self.transfers = RangeLookup(
            origin, self.transfer_s, (origin >= 0) & (self.to_stop >= 0)
        )
        origin = find_first_indices(nodes, ends["node"])
        self.last_walks = RangeLookup(origin, self.last_walk_s, origin >= 0)
        self.place = np.zeros(len(ends), np.int64)
        for column in ends.drop_columns(["node", "walk_s"]).columns:
            composite_key = pa.array(
                self.place * len(ends) + find_first_indices(column, column)
            )
            self.place = find_first_indices(pc.unique(composite_key), composite_key)


class _ParetoFront:
    """The current non-dominated labels, each bit-packed into an integer that sorts by stop, outset and time."""

    def __init__(self, source: np.ndarray, first_s: int, last_s: int, stable: bool):
        self._source = source
        self._first_s = first_s
        self._stable = stable
        self._outset_bits = len(source).bit_length()
        self._time_bits = int(last_s - first_s).bit_length()
        self._keys = np.empty(0, np.int64)

    def labels(self) -> _Labels:
        stop, outset, time = self._unpacked(self._keys)
        return _Labels(outset, stop, time + self._first_s)

    def admit(
        self, outset, stop, at_s, ties: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge in labels. Return the indices of the non-dominated ones and when a better outset reaches their stop."""
        if (
            int(stop.max(initial=0)).bit_length() + self._outset_bits + self._time_bits
            > 62
        ):
            raise ValueError("the period and the cutoff are too long for one search")
        candidates = (
            stop << self._outset_bits | outset
        ) << self._time_bits | at_s - self._first_s
        candidate_order = np.argsort(candidates, stable=self._stable)
        keys = np.concatenate([self._keys, candidates[candidate_order]])
        n_known = len(self._keys)
        merge_order = np.argsort(keys, stable=True)
        keys = keys[merge_order]
        stop, outset, time = self._unpacked(keys)
        dominated_from = exclusive_running_min(
            stop << self._outset_bits | self._source[outset], time, 1 << self._time_bits
        )
        non_dominated = time <= dominated_from if ties else time < dominated_from
        self._keys, added = keys[non_dominated], np.flatnonzero(
            non_dominated & (merge_order >= n_known)
        )
        return (
            candidate_order[merge_order[added] - n_known],
            dominated_from[added] + self._first_s,
        )

    def _unpacked(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prefix = keys >> self._time_bits
        return (
            prefix >> self._outset_bits,
            prefix & (1 << self._outset_bits) - 1,
            keys & (1 << self._time_bits) - 1,
        )


class _Batch:
    """Journey searches for one batch of a zone's start rows."""

    def __init__(self, zone: _Zone, request: SearchRequest):
        self._zone = zone
        self._request = request
        self._trace = "rides" in request.columns
        self.n_labels = 0

    def journeys(self, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        zone = self._zone
        by_ride_count = "n_rides" in self._request.columns
        rows, start_s, walk_s, stop, event = self._first_steps(rows)
        if not len(rows):
            return
        outset = self._number_outsets(rows, start_s)
        self._on_foot = (
            self._direct_walks(distinct(rows)) if self._request.or_walk else None
        )
        board_front, alight_front, destination_front = (
            _ParetoFront(
                self._source, self._start_s.min(), self._until_s.max(), self._trace
            )
            for _ in range(3)
        )
        if "start_s" in zone.starts.column_names:
            boarded, event = self._board(board_front, outset, stop, start_s + walk_s)
            outset, walk_s = outset[boarded], walk_s[boarded]
        parent = np.zeros_like(outset)
        legs = np.empty((1, 0, 3), np.int64)

        for n_rides in count(1):
            label, to_event = self._alight(outset, event, parent, walk_s)
            accepted, _ = alight_front.admit(
                outset[label], zone.stop[to_event], zone.arr_s[to_event]
            )
            if self._trace:
                accepted.sort()
                leg = np.stack(
                    [
                        walk_s[label[accepted]],
                        event[label[accepted]],
                        to_event[accepted],
                    ],
                    axis=1,
                )
                legs = np.concatenate(
                    [legs[parent[label[accepted]]], leg[:, None]], axis=1
                )
            frontier = _Labels(
                outset[label[accepted]],
                zone.stop[to_event[accepted]],
                zone.arr_s[to_event[accepted]],
                legs,
            )
            self.n_labels += len(accepted)
            if by_ride_count:
                yield self._finish(destination_front, frontier, n_rides)
            if not len(accepted) or n_rides == self._request.max_rides:
                break
            parent, edge = zone.transfers.between(
                frontier.stop, 0, self._until_s[frontier.outset] - frontier.at_s
            )
            outset = frontier.outset[parent]
            walk_s = zone.transfer_s[edge]
            boarded, event = self._board(
                board_front, outset, zone.to_stop[edge], frontier.at_s[parent] + walk_s
            )
            parent = parent[boarded]
            outset = outset[boarded]
            walk_s = walk_s[boarded]
        if not by_ride_count:
            yield self._finish(destination_front, alight_front.labels())

    def _horizon(self, start_s: np.ndarray) -> np.ndarray:
        return (
            self._request.horizon(start_s)
            if self._request.horizon
            else start_s + self._request.cutoff_s
        )

    def _first_steps(self, rows: np.ndarray) -> list[np.ndarray]:
        """Return each access leg's row, start time, walk time, stop and stop event (-1 for a fixed start time)."""
        zone = self._zone
        boarding_window = self._request.first_boardings
        stop, walk_s = zone.start_node[rows], np.zeros_like(rows)
        if not boarding_window:
            input_idx, edge = zone.transfers.between(stop, 0, self._request.cutoff_s)
            rows, stop, walk_s = (
                rows[input_idx],
                zone.to_stop[edge],
                zone.transfer_s[edge],
            )
        if "start_s" in zone.starts.column_names:
            start_s, event = _numbers(zone.starts, "start_s")[rows], np.full_like(
                rows, -1
            )
        else:
            input_idx, event = zone.departures.between(
                stop, *boarding_window or UNBOUNDED_TIME_RANGE
            )
            rows, stop, walk_s = rows[input_idx], stop[input_idx], walk_s[input_idx]
            start_s = zone.dep_s[event] - walk_s
        within_horizon = start_s + walk_s <= self._horizon(start_s)
        return [
            column[within_horizon] for column in (rows, start_s, walk_s, stop, event)
        ]

    def _number_outsets(self, rows: np.ndarray, start_s: np.ndarray) -> np.ndarray:
        keys = self._zone.rank[rows], -start_s, self._zone.source[rows]
        order = np.lexsort(keys)
        is_first = flag_run_starts(*(key[order] for key in keys))
        outset = np.empty_like(rows)
        outset[order] = np.cumsum(is_first) - 1
        self._row, self._start_s = rows[order[is_first]], start_s[order[is_first]]
        self._source, self._until_s = np.cumsum(
            flag_run_starts(self._zone.source[self._row])
        ), self._horizon(self._start_s)
        return outset

    def _pairs(self, rows: np.ndarray, destination: np.ndarray) -> np.ndarray:
        """Encode each start row's source and a destination as one integer origin-destination (OD) key."""
        return (
            np.searchsorted(self._zone.source, self._zone.source[rows])
            * len(self._zone.place)
            + destination
        )

    def _direct_walks(self, rows: np.ndarray) -> RangeLookup:
        """Index the shortest direct walk from each source of ``rows`` to each destination by OD key and walk time."""
        zone = self._zone
        input_idx, edge = zone.last_walks.between(
            zone.start_node[rows], 0, self._request.cutoff_s
        )
        od_keys = self._pairs(rows[input_idx], zone.place[edge])
        walk_s = zone.last_walk_s[edge]
        order = np.lexsort((walk_s, od_keys))
        return RangeLookup(
            od_keys[order], walk_s[order], flag_run_starts(od_keys[order])
        )

    def _board(
        self, board_front: _ParetoFront, outset, stop, at_s
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each departure to one label per source: the one with the best outset that can catch it."""
        accepted, dominated_from_s = board_front.admit(outset, stop, at_s)
        until_s = np.minimum(dominated_from_s - 1, self._until_s[outset[accepted]])
        input_idx, event = self._zone.departures.between(
            stop[accepted], at_s[accepted], until_s
        )
        return accepted[input_idx], event

    def _alight(self, outset, event, parent, walk_s) -> tuple[np.ndarray, np.ndarray]:
        """Expand boardings to downstream stop events, skipping those covered by an equal or better outset.

        Times may be out of order along a trip, so the covering label must also be able to alight there.
        """
        zone, n_events = self._zone, len(self._zone.run)
        label = np.flatnonzero(zone.tag[event] != zone.without[self._row][outset])
        label = label[np.argsort(outset[label] * n_events + event[label])]
        source_run_key = (
            self._source[outset[label]] * (n_events + 1) + zone.run[event[label]]
        )
        order = np.argsort(source_run_key, stable=True)
        label, from_event = label[order], event[label[order]]
        prior_boarding = exclusive_running_min(
            np.cumsum(flag_run_starts(source_run_key[order])), from_event, n_events
        )
        accepted = np.flatnonzero(
            (from_event < prior_boarding)
            | (zone.dep_s[from_event] < zone.dep_s.take(prior_boarding, mode="clip"))
        )
        if self._trace:
            accepted = accepted[
                np.lexsort(
                    (
                        from_event[accepted],
                        walk_s[label[accepted]],
                        zone.run[from_event[accepted]],
                        parent[label[accepted]],
                    )
                )
            ]
        label = label[accepted]
        from_event = from_event[accepted]
        prior_boarding = np.minimum(prior_boarding[accepted], n_events - 1)

        until_s = np.minimum(self._until_s[outset[label]], zone.latest_s)
        end = np.searchsorted(
            zone.soonest, zone.run_offset[from_event] + until_s, "right"
        )
        end = np.where(
            zone.serves_the_rest[prior_boarding],
            np.minimum(end, zone.next_call[prior_boarding]),
            end,
        )
        input_idx, to_event = expand_ranges(zone.next_call[from_event], end)
        arr_s = zone.arr_s[to_event]
        is_feasible = (arr_s >= zone.dep_s[from_event][input_idx]) & (
            arr_s <= until_s[input_idx]
        )
        return label[input_idx[is_feasible]], to_event[is_feasible]

    def _finish(
        self, destination_front: _ParetoFront, labels: _Labels, n_rides: int = 0
    ) -> pa.RecordBatch:
        """Add egress walks to the destinations and return the requested columns of the non-dominated journeys."""
        zone = self._zone
        label, edge = zone.last_walks.between(
            labels.stop, 0, self._until_s[labels.outset] - labels.at_s
        )
        outset = labels.outset[label]
        at_s = labels.at_s[label] + zone.last_walk_s[edge]
        destination = zone.place[edge]
        to_effective_time = self._request.counts_as
        effective_at_s = (
            np.minimum(to_effective_time(at_s), self._until_s[outset])
            if to_effective_time
            else at_s
        )
        accepted, _ = destination_front.admit(
            outset,
            destination,
            at_s if self._trace else effective_at_s,
            ties=self._trace,
        )
        if self._trace and to_effective_time:
            accepted = accepted[
                self._start_last(
                    outset[accepted], destination[accepted], effective_at_s[accepted]
                )
            ]
        if self._on_foot:
            od_keys = self._pairs(self._row[outset[accepted]], destination[accepted])
            duration_s = effective_at_s[accepted] - self._start_s[outset[accepted]]
            accepted = np.delete(
                accepted, self._on_foot.between(od_keys, 0, duration_s - 1)[0]
            )
        outset, edge = outset[accepted], edge[accepted]
        output = {
            "start_s": self._start_s[outset],
            "at_s": at_s[accepted],
            "n_rides": np.full(len(accepted), n_rides, np.int32),
        }
        if self._trace:
            output["rides"] = self._rides(labels.trail[label[accepted]])
        for table, rows in ((zone.starts, self._row[outset]), (zone.ends, edge)):
            passthrough_cols = (
                set(table.column_names)
                .intersection(self._request.columns)
                .difference(output)
            )
            output |= {name: table[name].take(rows) for name in passthrough_cols}
        return pa.record_batch({name: output[name] for name in self._request.columns})

    def _start_last(self, outset, destination, effective_at_s) -> np.ndarray:
        """Flag the journeys with the latest start per source, destination and effective arrival time.

        The input must be sorted by destination and outset.
        """
        is_first = flag_run_starts(destination, self._source[outset], effective_at_s)
        start_s = self._start_s[outset]
        return start_s == start_s[is_first][np.cumsum(is_first) - 1]

    def _rides(self, legs: np.ndarray) -> pa.ListArray:
        walk_s, from_event, to_event = legs.reshape(-1, 3).T.copy()
        boarding = self._zone.calls.take(from_event)
        alighting = self._zone.calls.take(to_event)
        fields = {
            "trip_id": boarding["trip_id"],
            "route_id": boarding["route_id"],
            "walk_s": walk_s,
        }
        fields |= {
            "from_stop": boarding["node"],
            "from_seq": boarding["seq"],
            "dep_s": boarding["dep_s"],
        }
        fields |= {
            "to_stop": alighting["node"],
            "to_seq": alighting["seq"],
            "arr_s": alighting["arr_s"],
        }
        offsets = np.arange(len(legs) + 1, dtype=np.int32) * legs.shape[1]
        return pa.ListArray.from_arrays(
            offsets,
            pa.record_batch({"run": boarding["run"], **fields}).to_struct_array(),
        )


def find_journeys(
    request: SearchRequest, **tables: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the non-dominated journeys from a zone's starts. Batch size adapts to the previous batch's label count."""
    zone = _Zone(**tables)
    bounds = np.append(np.flatnonzero(flag_run_starts(zone.source)), len(zone.source))
    offset, batch_size = 0, 1
    while offset < len(bounds) - 1:
        batch = _Batch(zone, request)
        end = min(offset + batch_size, len(bounds) - 1)
        yield from batch.journeys(np.arange(bounds[offset], bounds[end]))
        offset = end
        batch_size = max(
            min(
                2 * batch_size,
                batch_size * LABELS_PER_BATCH // (batch.n_labels + 1),
                SOURCES_PER_BATCH,
            ),
            1,
        )
