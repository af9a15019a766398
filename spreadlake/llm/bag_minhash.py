"""BagMinHash signatures (Ertl, 2018): a slot's collision probability is the weighted Jaccard similarity.

Weights are integers. Each element has a rate-1 Poisson process for every level up to its weight. Each
point is assigned to a random slot, and each slot keeps its earliest point. Rather than being simulated
individually, levels are grouped into a hierarchy of doubling ranges, (0, 1], (1, 2], (2, 4] and so on,
with one process per range. A point is assigned to one level in its range and is accepted if that level
does not exceed the weight. An element therefore needs a logarithmic number of processes, and each one
terminates once its time exceeds that of every slot in its bag.
"""

import numpy as np

from spreadlake.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices, concat_ranges
from spreadlake.llm.bags import Bags

_POINTS_PER_PASS = 1 << 18
_LABEL_MASK = np.uint64(0xFFFF)
_HALF_WORD_BITS = np.uint64(32)
_INFINITY_BITS = np.array(np.inf).view(np.uint64)


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Return the 16-bit label of the earliest point for each bag and slot. Bags must be non-empty."""
    n_ranges = np.frexp(bags.weights - 1)[1].astype(np.int64) + 1
    entry_indices = parent_indices(n_ranges)
    range_indices = concat_ranges(np.zeros_like(n_ranges), n_ranges)
    lower_bounds = (1 << range_indices) >> 1
    rates = np.maximum(lower_bounds, 1).astype(np.uint64)[:, None]
    n_levels = (bags.weights[entry_indices] - lower_bounds).astype(np.uint64)[:, None]
    rng_states = mix64(bags.elements[entry_indices] + range_indices.astype(np.uint64))[
        :, None
    ]
    bag_indices = bags.owners[entry_indices]
    last_times = np.zeros((len(entry_indices), 1))

    # Encode each point as the float bits of its time, which preserve sort order, with its label in the low bits.
    min_points = np.full((bags.n_bags, n_slots), _INFINITY_BITS)
    n_points = 1
    while len(bag_indices):
        next_states = (
            rng_states + np.arange(1, n_points + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        time_draws = mix64(next_states)
        level_slot_draws = mix64(time_draws)
        times = (
            last_times
            - np.cumsum(
                np.log(((time_draws >> np.uint64(12)) + 0.5) * 2.0**-52), axis=1
            )
            / rates
        )
        is_accepted = (
            (level_slot_draws >> _HALF_WORD_BITS) * rates >> _HALF_WORD_BITS
        ) < n_levels
        slots = (
            (level_slot_draws << _HALF_WORD_BITS >> _HALF_WORD_BITS)
            * np.uint64(n_slots)
            >> _HALF_WORD_BITS
        ).view(np.int64)
        points = np.where(
            is_accepted,
            times.view(np.uint64) & ~_LABEL_MASK | time_draws & _LABEL_MASK,
            _INFINITY_BITS,
        )
        np.minimum.at(
            min_points.reshape(-1),
            (bag_indices[:, None] * n_slots + slots).ravel(),
            points.ravel(),
        )

        active = np.flatnonzero(
            times[:, -1] < min_points.max(axis=1).view(np.float64)[bag_indices]
        )
        rng_states = next_states[active, -1:]
        last_times = times[active, -1:]
        bag_indices = bag_indices[active]
        rates = rates[active]
        n_levels = n_levels[active]
        n_points = max(1, min(2 * n_points, _POINTS_PER_PASS // max(len(active), 1)))
    return min_points.astype(np.uint16)
