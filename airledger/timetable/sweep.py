"""Connection scan over one day's legs within a single task, vectorized across origins.

A journey is bit-packed into one integer so that the larger value is the better one to extend. Its three fields are
the departure rank, the leg count and the index of the last leg, the latter two inverted. Zero means no journey.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Maximum journeys in memory per scan, one for each leg and origin. Larger days split their origins across scans.
SWEEP_JOURNEYS = 16_000_000

_BITS = 21
MAX_LEGS = 2**_BITS - 1


def find_best_journeys(day: pa.Table, connection: int) -> Iterator[pa.RecordBatch]:
    """Yield the best journey for each airport pair. Leg times and ``connection`` must use the same unit."""
    sort_keys = [
        ("arrive_at", "ascending"),
        ("depart_at", "descending"),
        ("itinerary", "descending"),
    ]
    legs = day.sort_by(sort_keys).combine_chunks().to_batches()[0]
    airports = pa.concat_arrays([legs["origin"], legs["dest"]]).dictionary_encode()
    origin, dest = airports.indices.to_numpy().astype("int64").reshape(2, -1)
    depart_at = legs["depart_at"].to_numpy()
    arrive_at = legs["arrive_at"].to_numpy()
    origin_ids = range(origin.max() + 1)
    chunk_size = max(1, SWEEP_JOURNEYS // len(legs))
    for start in origin_ids[::chunk_size]:
        earliest_journeys, predecessors = _scan_connections(
            origin_ids[start : start + chunk_size],
            origin,
            dest,
            depart_at,
            arrive_at + connection,
        )
        leg_indices, offsets = _reconstruct_paths(earliest_journeys, predecessors)
        first_legs = legs.take(leg_indices[offsets[:-1]])
        last_legs = legs.take(leg_indices[offsets[1:] - 1])
        leg_ids = legs["itinerary"].take(leg_indices)
        yield pa.record_batch(
            {
                "flight_date": first_legs["flight_date"],
                "origin": first_legs["origin"],
                "dest": last_legs["dest"],
                "depart_at": first_legs["depart_at"],
                "arrive_at": last_legs["arrive_at"],
                "legs": np.diff(offsets).astype("int32"),
                "itinerary": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, leg_ids),
                    pa.scalar(">", leg_ids.type),
                ),
            }
        )


def _scan_connections(
    origin_ids: range,
    origin: np.ndarray,
    dest: np.ndarray,
    depart_at: np.ndarray,
    ready_at: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``origin_ids``, return the earliest journey to each airport and the best predecessor for each leg.

    Legs must be sorted by ``ready_at``, the arrival time plus the minimum connection time.
    """
    num_legs = len(origin)
    num_origins = len(origin_ids)
    predecessors = np.zeros((num_legs, num_origins), "int64")
    best_journeys, earliest_journeys = np.zeros(
        (2, max(origin.max(), dest.max()) + 1, num_origins), "int64"
    )
    seed_legs = np.flatnonzero(
        (origin >= origin_ids.start) & (origin < origin_ids.stop)
    )
    departure_rank = np.unique(depart_at, return_inverse=True)[1] + 1
    predecessors[seed_legs, origin[seed_legs] - origin_ids.start] = (
        departure_rank[seed_legs] << _BITS | MAX_LEGS
    ) << _BITS

    ready_times, arrival_offsets = np.unique(ready_at, return_index=True)
    departure_order = np.argsort(depart_at)
    departure_groups = np.split(
        departure_order, np.searchsorted(depart_at[departure_order], ready_times)
    )
    origin_cols = np.arange(num_origins)
    extension_deltas = (2**_BITS + np.arange(num_legs))[:, None]
    for departing_legs, (start, stop) in zip(
        departure_groups, pairwise([*arrival_offsets, num_legs])
    ):
        predecessors[departing_legs] = np.maximum(
            predecessors[departing_legs], best_journeys[origin[departing_legs]]
        )
        candidates = (predecessors[start:stop] | MAX_LEGS) - extension_deltas[
            start:stop
        ]
        dest_ids = dest[start:stop]
        np.maximum.at(
            best_journeys.ravel(),
            (dest_ids[:, None] * num_origins + origin_cols).ravel(),
            candidates.ravel(),
        )
        current_earliest = earliest_journeys[dest_ids]
        earliest_journeys[dest_ids] = np.where(
            current_earliest, current_earliest, best_journeys[dest_ids]
        )
    earliest_journeys[origin_ids, origin_cols] = 0
    return earliest_journeys, predecessors


def _reconstruct_paths(
    earliest_journeys: np.ndarray, before: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened leg indices of all journeys in travel order, and the offsets that delimit each journey."""
    journeys = earliest_journeys[earliest_journeys > 0]
    origin_cols = np.nonzero(earliest_journeys)[1]
    remaining_legs = MAX_LEGS - (journeys >> _BITS & MAX_LEGS)
    offsets = np.concatenate([[0], np.cumsum(remaining_legs)])
    leg_indices = np.empty(offsets[-1], "int64")
    active = np.arange(len(journeys))
    while len(active):
        remaining_legs[active] -= 1
        last_legs = MAX_LEGS - (journeys[active] & MAX_LEGS)
        leg_indices[offsets[active] + remaining_legs[active]] = last_legs
        journeys[active] = before[last_legs, origin_cols[active]]
        active = active[remaining_legs[active] > 0]
    return leg_indices, offsets


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
