"""In-memory graph algorithms for networks small enough to process in a single task."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle


def compute_pagerank(legs: pd.DataFrame, damping: float, steps: int) -> pd.DataFrame:
    """Return each airport's ``departures`` and its PageRank ``centrality``, computed by power iteration."""
    airports, origin, dest = _index_airports(legs)
    num_airports = len(airports)
    departures = np.bincount(origin, legs["flights"], num_airports)
    edge_weights = damping * legs["flights"].to_numpy() / departures[origin]
    ranks = np.full(num_airports, 1 / num_airports)
    for _ in range(steps):
        contributions = np.bincount(dest, ranks[origin] * edge_weights, num_airports)
        ranks = contributions + (1 - contributions.sum()) / num_airports
    return pd.DataFrame(
        {
            "airport": airports,
            "departures": departures.astype("int64"),
            "centrality": ranks,
        }
    )


def find_connected_components(legs: pd.DataFrame) -> pd.DataFrame:
    """Return each airport's ``component`` and the component's size, using minimum-label propagation."""
    airports, origin, dest = _index_airports(legs)
    labels = np.arange(len(airports))
    while (labels[origin] != labels[dest]).any():
        endpoint_labels = np.stack([labels[origin], labels[dest]])
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return pd.DataFrame(
        {
            "airport": airports,
            "component": airports[labels],
            "component_airports": np.bincount(labels)[labels],
            "component_flights": np.bincount(labels[origin], legs["flights"]).astype(
                "int64"
            )[labels],
        }
    )


def _index_airports(legs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted airport codes, and each leg's origin and destination as indices into them."""
    indices, airports = pd.factorize(
        np.concatenate([legs["origin"], legs["dest"]]), sort=True
    )
    return airports, indices[: len(legs)], indices[len(legs) :]


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
