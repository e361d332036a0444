"""Batched Viterbi decoding of many short lattices, with one vectorized step per position."""

import itertools
from collections.abc import Iterable

import numpy as np

from airledger.llm.arrays import factorize, lengths_to_offsets, concat_ranges
from airledger.llm.characters import CONTEXT_BITS, SEPARATOR, IS_LETTER, CharacterArrays

# The candidate (output, cost) pairs at each position.
Lattice = Iterable[list[tuple[str, float]]]

_FINAL_SEPARATOR = [(" ", 0.0)]


def find_best_paths(
    lattices: Iterable[Lattice], model: CharacterArrays, beam: float
) -> list[str]:
    """Return the output of the lowest-cost path through each lattice.

    Accepts 1 to 65,536 lattices, each scored as if surrounded by separators. Paths that cost more than ``beam``
    above the best in their lattice are pruned. Ties go to the first path found.
    """
    terminated = [[*lattice, _FINAL_SEPARATOR] for lattice in lattices]
    positions, position_offsets = _flatten_with_offsets(terminated)
    arcs, arc_offsets = _flatten_with_offsets(positions)
    outputs = [output for output, _ in arcs]
    arc_costs = np.array([cost for _, cost in arcs])
    code_points = np.frombuffer("".join(outputs).encode("utf-32-le"), np.uint32)
    symbols = np.where(IS_LETTER.take(code_points, mode="clip"), code_points, SEPARATOR)
    symbol_offsets = lengths_to_offsets(list(map(len, outputs)))
    depths, arc_counts, output_lengths = map(
        np.diff, (position_offsets, arc_offsets, symbol_offsets)
    )

    lattice_ids = np.arange(len(terminated))
    contexts = np.full(len(terminated), SEPARATOR, np.uint64)
    costs = np.zeros(len(terminated))
    backpointers = []
    for depth in range(depths.max()):
        best_costs = np.full(len(terminated), np.inf)
        is_last_step = depths == depth + 1
        np.minimum.at(best_costs, lattice_ids, costs)
        paths = np.flatnonzero(
            (depths[lattice_ids] > depth)
            & (is_last_step[lattice_ids] | (costs <= best_costs[lattice_ids] + beam))
        )
        pos = position_offsets[lattice_ids[paths]] + depth
        parents = np.repeat(paths, arc_counts[pos])
        arc_ids = concat_ranges(arc_offsets[pos], arc_counts[pos])
        contexts, model_costs = model.walk(
            contexts[parents], symbols, symbol_offsets[arc_ids], output_lengths[arc_ids]
        )
        lattice_ids = lattice_ids[parents]
        costs = costs[parents] + arc_costs[arc_ids] + model_costs
        # Keep the best path per lattice and context, or the single best path at the end of a lattice.
        survivors = _argmin_per_key(
            lattice_ids.astype(np.uint64) << CONTEXT_BITS
            | contexts * ~is_last_step[lattice_ids],
            costs,
        )
        lattice_ids = lattice_ids[survivors]
        contexts = contexts[survivors]
        costs = costs[survivors]
        backpointers.append(
            (
                parents[survivors],
                arc_ids[survivors],
                np.flatnonzero(is_last_step[lattice_ids]),
            )
        )

    on_best_path = np.zeros(len(arcs), bool)
    paths = np.empty(0, np.int64)
    for parents, arc_ids, finished_paths in reversed(backpointers):
        paths = np.concatenate([paths, finished_paths])
        on_best_path[arc_ids[paths]] = True
        paths = parents[paths]
    best_outputs = list(itertools.compress(outputs, on_best_path.tolist()))
    return [
        "".join(best_outputs[start : end - 1])
        for start, end in itertools.pairwise(position_offsets.tolist())
    ]


def _flatten_with_offsets(lists: list[list]) -> tuple[list, np.ndarray]:
    return list(itertools.chain.from_iterable(lists)), lengths_to_offsets(
        list(map(len, lists))
    )


def _argmin_per_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum cost for each key, with keys in order of first appearance."""
    unique_keys, codes = factorize(keys)
    min_costs = np.full(len(unique_keys), np.inf)
    first_indices = np.full(len(unique_keys), len(keys))
    np.minimum.at(min_costs, codes, costs)
    min_indices = np.flatnonzero(costs == min_costs[codes])
    np.minimum.at(first_indices, codes[min_indices], min_indices)
    return first_indices
