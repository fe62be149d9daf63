"""Plan sequence packing as a cutting-stock problem, using only a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The LP relaxation minimises the
number of sequences while covering the demand for each length (Gilmore and Gomory, 1961). Its size
depends on the capacity and not on the number of pieces.
"""

from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# A length's weight is exp(sharpness * price). Higher sharpness gets closer to the optimum.
SHARPNESS = np.geomspace(20, 3000, 24)
UPDATES_PER_PRICING = 40
USAGE_TOLERANCE = 1e-4
# Total solve-and-round passes. Each later pass solves for the demand left over by rounding.
SOLVES = 2


def plan_sequences(demand: np.ndarray) -> dict[Configuration, int]:
    """Return sequence counts per configuration that pack exactly ``demand[n]`` pieces of length n.

    The capacity is ``len(demand) - 1``.
    """
    remaining = demand.astype(np.int64)
    plan = Counter()
    for _ in range(SOLVES):
        if remaining.any():
            _round_solution(solve_fractional(remaining), remaining, plan)
    _pack_best_fit(remaining, plan)
    return dict(sorted((+plan).items(), reverse=True))


def solve_fractional(demand: np.ndarray) -> dict[Configuration, float]:
    """Solve the LP relaxation with multiplicative weights and column generation.

    A configuration's usage is proportional to the product of its lengths' weights. Each update
    scales a weight according to its length's ratio of demand to coverage. Between rounds of
    updates, a knapsack pricing step finds the most valuable configurations at the current prices.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    prices = np.arange(capacity + 1) / capacity
    # Always keep one configuration per length in the pool so that its price stays bounded.
    uniform = {(length,) * (capacity // length) for length in lengths.tolist()}
    solution = {}
    for sharpness in SHARPNESS:
        pool = sorted(
            uniform | solution.keys() | _generate_configurations(prices, lengths)
        )
        solution, prices = _update_weights(pool, demand, prices, sharpness)
    return solution


def _update_weights(
    pool: list[Configuration], demand: np.ndarray, prices: np.ndarray, sharpness: float
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Update the weights over a fixed pool and return the non-negligible usages and new prices."""
    lengths = np.flatnonzero(demand)
    sizes = np.array([len(configuration) for configuration in pool])
    flat_lengths = np.array(
        [length for configuration in pool for length in configuration]
    )
    pool_index = np.repeat(np.arange(len(pool)), sizes)
    offsets = np.cumsum(sizes) - sizes
    scale = np.minimum.reduceat(demand[flat_lengths], offsets)

    def compute_log_weights(prices: np.ndarray) -> np.ndarray:
        return sharpness * (np.add.reduceat(prices[flat_lengths], offsets) - 1)

    # Penalise high-value new configurations, which would otherwise destabilise all prices at once.
    penalty = np.maximum(compute_log_weights(prices), 0)

    def compute_usage(prices: np.ndarray) -> np.ndarray:
        return scale * np.exp(np.clip(compute_log_weights(prices) - penalty, -600, 600))

    usage, step = compute_usage(prices), np.zeros(len(prices))
    for _ in range(UPDATES_PER_PRICING):
        coverage = np.bincount(flat_lengths, usage[pool_index])[lengths]
        # All lengths in a configuration update together, so divide the step by the mean size.
        mean_size = (
            np.bincount(flat_lengths, (usage * sizes)[pool_index])[lengths] / coverage
        )
        step[lengths] = np.log(demand[lengths] / coverage) / (sharpness * mean_size)
        for step_size in 0.5 ** np.arange(12):
            trial_prices = np.maximum(prices + step_size * step, 0)
            trial_usage = compute_usage(trial_prices)
            if trial_usage.sum() - usage.sum() <= sharpness * (
                demand @ (trial_prices - prices)
            ):
                prices, usage = trial_prices, trial_usage
                break
    return {
        pool[i]: usage[i] for i in np.flatnonzero(usage > USAGE_TOLERANCE * scale)
    }, prices


def _generate_configurations(
    prices: np.ndarray, lengths: np.ndarray
) -> set[Configuration]:
    """Return each length's best configurations with up to one, two and unlimited extra pieces."""
    capacity = len(prices) - 1
    unbounded_row = 3
    best_value = np.zeros((unbounded_row + 1, capacity + 1))
    best_pieces = [[()] * (capacity + 1) for _ in best_value]
    # Knapsack DP: rows 1 and 2 extend the previous row by one piece; the last row extends itself.
    source_rows = [0, 1, unbounded_row]
    for space in range(lengths[0], capacity + 1):
        feasible_lengths = lengths[: np.searchsorted(lengths, space, "right")]
        totals = (
            best_value[:, space - feasible_lengths][source_rows]
            + prices[feasible_lengths]
        )
        for row, (source_row, best_index) in enumerate(
            zip(source_rows, totals.argmax(axis=1)), 1
        ):
            length = int(feasible_lengths[best_index])
            best_value[row, space] = totals[row - 1, best_index]
            best_pieces[row][space] = (length, *best_pieces[source_row][space - length])
    return {
        tuple(sorted((length, *row[capacity - length]), reverse=True))
        for row in best_pieces[1:]
        for length in lengths.tolist()
    }


def _round_solution(
    solution: dict[Configuration, float], remaining: np.ndarray, plan: Counter
) -> None:
    """Round the solution to whole sequences, updating ``plan`` and ``remaining`` in place.

    Integer parts go first, then fractions of 0.5 or more, both capped by the remaining demand.
    """
    by_fraction = sorted(
        solution, key=lambda configuration: -(solution[configuration] % 1)
    )
    targets = [
        (configuration, int(usage))
        for configuration, usage in solution.items()
        if usage >= 1
    ]
    targets += [
        (configuration, 1)
        for configuration in by_fraction
        if solution[configuration] % 1 >= 0.5
    ]
    for configuration, target_count in targets:
        required = Counter(configuration)
        n_sequences = min(
            target_count,
            *(int(remaining[length]) // count for length, count in required.items())
        )
        if n_sequences:
            plan[configuration] += n_sequences
            remaining[list(required)] -= n_sequences * np.array(list(required.values()))


def _pack_best_fit(remaining: np.ndarray, plan: Counter) -> None:
    """Add the remaining pieces to ``plan`` in place, using best-fit decreasing."""
    capacity = len(remaining) - 1
    by_free_space = [[] for _ in remaining]
    for configuration in plan:
        by_free_space[capacity - sum(configuration)].append(configuration)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pieces = int(remaining[length])
        while n_pieces:
            space = next(
                (space for space in range(length, capacity) if by_free_space[space]),
                capacity,
            )
            per_sequence = min(space // length, n_pieces)
            base, n_sequences = (), n_pieces // per_sequence
            if space < capacity:
                base = by_free_space[space][-1]
                n_sequences = min(n_sequences, plan[base])
                plan[base] -= n_sequences
                if not plan[base]:
                    by_free_space[space].pop()
            extended = base + (length,) * per_sequence
            if not plan[extended]:
                by_free_space[space - length * per_sequence].append(extended)
            plan[extended] += n_sequences
            n_pieces -= n_sequences * per_sequence
