"""Bin packing over a length histogram using the configuration linear program (Gilmore and Gomory, 1961).

A *configuration* is a multiset of lengths that fits into one sequence. The LP chooses how often to use each one to
cover the demand for every length with the fewest sequences. It is solved with multiplicative weights: each length
has a weight, a configuration's usage is proportional to the product of its lengths' weights, and each weight is
multiplied by a power of its length's demand-to-coverage ratio. The log weights serve as dual prices for column
generation, where a knapsack pricing problem finds new configurations.

Time and memory depend on the capacity, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

Configuration = tuple[int, ...]

# Sharpness is an inverse temperature: a reduced cost of 1 / sharpness lowers a configuration's usage by a factor of e.
# It increases with each pricing round: low values let prices adjust quickly, and high values eliminate wasted space.
FIRST_SHARPNESS = 100.0
SHARPENING = 1.08
LAST_SHARPNESS = 3000.0
UPDATES_PER_PRICING = 15
FIRST_PRICINGS, LATER_PRICINGS = 70, 4
MAX_ROUNDING_PASSES = 10


def plan_sequences(
    histogram: dict[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, covering the histogram's pieces exactly.

    The fractional solution is rounded down, the largest fractional parts are rounded up, and the LP is re-solved
    for the residual demand. Any remaining pieces are placed using best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())

    plan: Counter[Configuration] = Counter()
    master_problem = _RestrictedMasterProblem(capacity)
    for rounding_pass in range(MAX_ROUNDING_PASSES):
        if not demand.any():
            break
        usage = master_problem.solve(
            demand, LATER_PRICINGS if rounding_pass else FIRST_PRICINGS
        )
        plan += _round_solution(master_problem.configurations, usage, demand)
    return _add_by_best_fit(plan, demand, capacity)


def find_best_configurations(
    prices: np.ndarray, lengths: np.ndarray
) -> list[Configuration]:
    """Return the highest-value configuration containing each length, by solving one unbounded knapsack problem.

    ``lengths`` must be sorted in ascending order.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_packings: list[Configuration] = [()] * (capacity + 1)
    item_prices = prices[lengths]
    for space, num_feasible in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    ):
        if num_feasible:
            candidate_values = (
                item_prices[:num_feasible] + best_values[space - lengths[:num_feasible]]
            )
            best_index = candidate_values.argmax()
            length = int(lengths[best_index])
            best_values[space], best_packings[space] = candidate_values[best_index], (
                length,
                *best_packings[space - length],
            )
    return [
        tuple(sorted((length, *best_packings[capacity - length]), reverse=True))
        for length in lengths.tolist()
    ]


class _RestrictedMasterProblem:
    """The LP over the configurations generated so far, stored as a sparse matrix. Weights warm-start the next solve."""

    def __init__(self, capacity: int) -> None:
        self.sharpness = FIRST_SHARPNESS
        self.log_weights = self.sharpness * np.arange(capacity + 1) / capacity
        self.configurations: dict[Configuration, int] = {}
        self.entries = np.empty((3, 0), np.int64)

    def solve(self, demand: np.ndarray, pricing_rounds: int) -> np.ndarray:
        """Return the fractional number of sequences for each configuration."""
        lengths = np.flatnonzero(demand)
        scale = demand[lengths].mean()
        for _ in range(pricing_rounds):
            next_sharpness = min(self.sharpness * SHARPENING, LAST_SHARPNESS)
            self.log_weights, self.sharpness = (
                self.log_weights * next_sharpness / self.sharpness,
                next_sharpness,
            )
            self._admit(find_best_configurations(self.log_weights, lengths))
            usage = self._update_weights(demand, scale)
        return usage * scale

    def _admit(self, candidates: list[Configuration]) -> None:
        new_entries = []
        for configuration in candidates:
            if configuration not in self.configurations:
                config_id = self.configurations[configuration] = len(
                    self.configurations
                )
                new_entries += [
                    (config_id, length, multiplicity)
                    for length, multiplicity in Counter(configuration).items()
                ]
        self.entries = np.hstack(
            [self.entries, np.array(new_entries, np.int64).reshape(-1, 3).T]
        )

    def _update_weights(self, demand: np.ndarray, scale: float) -> np.ndarray:
        num_configs = len(self.configurations)
        has_demand = demand > 0
        is_usable = (
            np.bincount(self.entries[0], ~has_demand[self.entries[1]], num_configs) == 0
        )
        config_ids, lengths, multiplicities = self.entries[
            :, is_usable[self.entries[0]]
        ]
        piece_counts = np.bincount(config_ids, multiplicities, num_configs)[config_ids]
        for _ in range(UPDATES_PER_PRICING):
            log_usage = (
                np.bincount(
                    config_ids, multiplicities * self.log_weights[lengths], num_configs
                )
                - self.sharpness
            )
            usage = np.exp(log_usage.clip(-500, 30)) * is_usable
            entry_coverage = usage[config_ids] * multiplicities
            coverage = np.bincount(lengths, entry_coverage, len(demand))[has_demand]
            # All weights in a configuration are updated together, so divide the step size by the mean piece count.
            step_size = (
                coverage
                / np.bincount(lengths, entry_coverage * piece_counts, len(demand))[
                    has_demand
                ]
            )
            self.log_weights[has_demand] += step_size * np.log(
                demand[has_demand] / scale / coverage
            ).clip(max=1)
            self.log_weights.clip(0, out=self.log_weights)
        return usage


def _round_solution(
    configurations: dict[Configuration, int], usage: np.ndarray, demand: np.ndarray
) -> Counter[Configuration]:
    """Round usage down, then round up the largest fractional parts to cover a third of the remainder.

    Allocated pieces are subtracted from ``demand`` in place.
    """
    configs_by_id = list(configurations)
    allocation = Counter()

    def allocate(config_id: int, requested_count: int) -> int:
        lengths, multiplicities = np.unique(
            configs_by_id[config_id], return_counts=True
        )
        allocated_count = min(
            requested_count, int((demand[lengths] // multiplicities).min())
        )
        demand[lengths] -= allocated_count * multiplicities
        allocation[configs_by_id[config_id]] += allocated_count
        return allocated_count

    fractional_parts, integer_parts = np.modf(usage)
    for config_id in np.argsort(-usage, kind="stable")[
        : np.count_nonzero(integer_parts)
    ]:
        allocate(config_id, int(integer_parts[config_id]))
    round_up_budget = fractional_parts.sum() / 3
    for config_id in np.argsort(-fractional_parts, kind="stable")[
        : np.count_nonzero(fractional_parts > 0.1)
    ]:
        if round_up_budget <= 0:
            break
        round_up_budget -= allocate(config_id, 1)
    return allocation


def _add_by_best_fit(
    plan: Counter[Configuration], demand: np.ndarray, capacity: int
) -> dict[Configuration, int]:
    """Pack the remaining pieces using best-fit decreasing, opening new sequences when none has enough space."""
    by_free_space: defaultdict[int, Counter[Configuration]] = defaultdict(Counter)

    def add_sequences(configuration: Configuration, count: int) -> None:
        if count and configuration:
            by_free_space[capacity - sum(configuration)][configuration] += count

    for configuration, count in plan.items():
        add_sequences(configuration, count)
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if by_free_space.get(free_space)
                ),
                capacity,
            )
            configuration, count = (
                by_free_space[free_space].popitem()
                if free_space < capacity
                else ((), remaining)
            )
            pieces_per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // pieces_per_sequence)
            add_sequences(configuration, count - num_filled)
            add_sequences(configuration + (length,) * pieces_per_sequence, num_filled)
            remaining -= num_filled * pieces_per_sequence
    return dict(
        sorted(
            item
            for configurations in by_free_space.values()
            for item in configurations.items()
        )
    )
