"""Plan how to pack fixed-capacity sequences, using only a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear
program (cutting-stock LP) minimises the fractional number of sequences needed to cover the
histogram. Its size depends on the capacity, not on the corpus.

Each length has a dual price, and each known configuration has a share (its fractional sequence
count). Multiplicative weight updates raise the prices of under-covered lengths and the shares of
configurations priced above the cost of one sequence. Column generation finds more of these by
solving a knapsack over the prices. Iterative rounding fixes the integer parts of the shares and
re-solves for the residual demand.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

Configuration = tuple[int, ...]

# Shares need a large step size to respond to as little as one wasted token in a thousand. For
# the updates to converge, the product of the two step sizes must stay below 1.
_SHARE_STEP_SIZE = 120.0
_PRICE_STEP_SIZE = 0.006
_UPDATES_PER_PRICING = 100
_INITIAL_PRICING_ROUNDS = 30
_SUBSEQUENT_PRICING_ROUNDS = 8

# Both are fractions of the maximum number of times a configuration could be used.
_ENTERING_SHARE = 0.02
_NEGLIGIBLE_SHARE = 1e-4

# Minimum fraction of the remaining sequences to fix in each rounding pass.
_FIXED_PER_PASS = 0.3


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration, packing every piece exactly once.

    ``histogram`` maps each piece length, from 1 to ``capacity``, to its number of pieces.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Piece lengths must lie between 1 and {capacity}.")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())

    plan = Counter()
    shares, pricing_rounds = (
        dict(pack_best_fit_decreasing(demand)),
        _INITIAL_PRICING_ROUNDS,
    )
    while demand.any():
        shares = solve_lp_relaxation(demand, shares, pricing_rounds)
        fixed, demand = _round_solution(
            shares or pack_best_fit_decreasing(demand), demand
        )
        plan += fixed
        shares = {config: share - fixed[config] for config, share in shares.items()}
        pricing_rounds = _SUBSEQUENT_PRICING_ROUNDS
    return _repack_underfilled(plan, capacity)


def solve_lp_relaxation(
    demand: np.ndarray, initial_shares: dict[Configuration, float], pricing_rounds: int
) -> dict[Configuration, float]:
    """Return shares that approximately cover ``demand``, warm-started from ``initial_shares``."""
    prices = np.arange(len(demand)) / (len(demand) - 1)
    stock = demand.tolist()
    solution = defaultdict(float)
    for config, share in initial_shares.items():
        if share > 0 and (clipped := _clip_to_stock(config, stock)):
            solution[clipped] += share
    for _ in range(pricing_rounds):
        for config in _find_max_price_configurations(prices, demand):
            clipped = _clip_to_stock(config, stock)
            solution.setdefault(
                clipped, _ENTERING_SHARE * min(stock[length] for length in clipped)
            )
        solution = _apply_multiplicative_updates(solution, prices, demand)
    return solution


def _apply_multiplicative_updates(
    solution: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> dict[Configuration, float]:
    """Return the updated shares, pruning negligible ones. Updates ``prices`` in place."""
    sizes = np.array([len(config) for config in solution])
    lengths = np.array([length for config in solution for length in config])
    starts = np.cumsum(sizes) - sizes
    config_indices = np.repeat(np.arange(len(solution)), sizes)
    shares, has_demand = np.array(list(solution.values()), float), demand > 0
    min_shares = _NEGLIGIBLE_SHARE * np.minimum.reduceat(demand[lengths], starts)
    for _ in range(_UPDATES_PER_PRICING):
        gain = np.add.reduceat(prices[lengths], starts) - 1
        previous_shares = shares
        shares = np.maximum(
            shares * np.exp(np.clip(_SHARE_STEP_SIZE * gain, -0.5, 0.5)), min_shares
        )
        # Extrapolate one step ahead so that prices and shares do not oscillate around the optimum.
        covered = np.bincount(
            lengths, (2 * shares - previous_shares)[config_indices], len(demand)
        )
        shortfall = np.maximum(1 - covered[has_demand] / demand[has_demand], -2)
        prices[has_demand] *= np.exp(_PRICE_STEP_SIZE * shortfall)
    is_active = shares > min_shares
    return {
        config: share
        for config, share, keep in zip(solution, shares, is_active, strict=True)
        if keep
    }


def _find_max_price_configurations(
    prices: np.ndarray, demand: np.ndarray
) -> set[Configuration]:
    """Solve an unbounded knapsack for the top-priced configuration with each demanded length."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    best_value = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    num_fitting = np.cumsum(demand > 0)
    values = prices[lengths]
    for space in range(lengths[0], capacity + 1):
        options = (
            best_value[space - lengths[: num_fitting[space]]]
            + values[: num_fitting[space]]
        )
        best_index = options.argmax()
        best_value[space], last_length[space] = options[best_index], int(
            lengths[best_index]
        )

    def backtrack(first_length: int) -> Configuration:
        config = [first_length]
        space = capacity - first_length
        while last_length[space]:
            config.append(last_length[space])
            space -= last_length[space]
        return tuple(sorted(config, reverse=True))

    return {backtrack(length) for length in lengths.tolist()}


def _clip_to_stock(config: Configuration, stock: list[int]) -> Configuration:
    """Cap the occurrences of each length in a configuration at its available stock."""
    return tuple(
        length
        for index, length in enumerate(config)
        if stock[length] > index or config[index - stock[length]] != length
    )


def _round_solution(
    shares: dict[Configuration, float], demand: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Round shares down, then the largest remainders up. Return the counts and residual demand."""
    fixed, stock = Counter(), demand.tolist()

    def allocate(config: Configuration, count: int) -> int:
        count = min(
            count,
            *(stock[length] // copies for length, copies in Counter(config).items()),
        )
        fixed[config] += count
        for length in config:
            stock[length] -= count
        return count

    quota = _FIXED_PER_PASS * sum(shares.values())
    quota -= sum(
        allocate(config, int(share)) for config, share in shares.items() if share >= 1
    )
    for config in sorted(shares, key=lambda config: fixed[config] - shares[config]):
        if quota <= 0:
            break
        quota -= allocate(config, 1)
    return +fixed, np.array(stock)


def _repack_underfilled(
    plan: Counter[Configuration], capacity: int
) -> Counter[Configuration]:
    """Repack sequences left underfilled by rounding when best-fit decreasing needs fewer."""
    slack = capacity // 2
    while slack:
        underfilled = Counter(
            {config: n for config, n in plan.items() if sum(config) <= capacity - slack}
        )
        demand = np.zeros(capacity + 1, np.int64)
        for config, count in underfilled.items():
            np.add.at(demand, list(config), count)
        repacked = pack_best_fit_decreasing(demand)
        if repacked.total() < underfilled.total():
            plan = plan - underfilled + repacked
        slack //= 2
    return plan


def pack_best_fit_decreasing(demand: np.ndarray) -> Counter[Configuration]:
    """Pack pieces using best-fit decreasing, filling identical sequences in bulk."""
    capacity = len(demand) - 1
    free_spaces = [capacity]
    bins_by_space = defaultdict(list, {capacity: [((), int(demand.sum()))]})

    def add_bins(space: int, config: Configuration, count: int) -> None:
        if count:
            if not bins_by_space[space]:
                insort(free_spaces, space)
            bins_by_space[space].append((config, count))

    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            index = bisect_left(free_spaces, length)
            space = free_spaces[index]
            config, count = bins_by_space[space].pop()
            if not bins_by_space[space]:
                del free_spaces[index]
            copies = min(remaining, space // length)
            bins_used = min(count, remaining // copies)
            add_bins(space, config, count - bins_used)
            add_bins(space - copies * length, config + (length,) * copies, bins_used)
            remaining -= bins_used * copies

    plan = Counter()
    for groups in bins_by_space.values():
        for config, count in groups:
            plan[config] += count
    del plan[()]
    return plan
