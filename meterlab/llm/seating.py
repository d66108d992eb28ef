"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables serving each dish. Given the rest
of the model, *c* customers of one dish occupy *t* tables with probability proportional to
``S(c, t) * rate ** t``, where S is a generalised Stirling number that sums over all such arrangements
(Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006). Sampling *t* therefore resamples the
seating of all customers of the dish in one step.
"""

from collections.abc import Iterator

import numpy as np

from meterlab.llm.arrays import find_run_offsets, stable_argsort

# Sampling is exact up to this many customers. Larger counts use a saddle-point approximation of S.
MAX_EXACT_CUSTOMERS = 1_024


def sample_table_counts(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count of each dish, given its customer count and its (positive) new-table rate."""
    table_counts = np.minimum(customer_counts, 1)
    capped_counts = np.minimum(customer_counts, MAX_EXACT_CUSTOMERS + 1)
    order = stable_argsort(capped_counts)
    ratio_rows = stirling_ratios(discount, MAX_EXACT_CUSTOMERS)
    for dishes in np.split(order, find_run_offsets(capped_counts[order])[1:-1]):
        num_customers = capped_counts[dishes].max(initial=0)
        if num_customers > MAX_EXACT_CUSTOMERS:
            table_counts[dishes] = _sample_by_saddle_point(
                customer_counts[dishes], rates[dishes], discount, rng
            )
        elif num_customers > 1:
            log_stirling = np.log(
                next(row for row in ratio_rows if len(row) == num_customers)
            ).cumsum()
            log_weights = log_stirling[:, None] + np.arange(num_customers)[
                :, None
            ] * np.log(rates[dishes])
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[dishes] += (
                cum_weights < rng.random(len(dishes)) * cum_weights[-1]
            ).sum(axis=0)
    return table_counts


def stirling_ratios(discount: float, max_customers: int) -> Iterator[np.ndarray]:
    """For c = 1 to ``max_customers``, yield an array of 1 followed by S(c, t + 1) / S(c, t) for t = 1 to c - 1.

    A new customer opens a table or joins one, so S(c + 1, t) = S(c, t - 1) + (c - discount * t) * S(c, t).
    """
    ratios = np.ones(max_customers + 1)
    discounts = discount * np.arange(1, max_customers + 1)
    for num_customers in range(1, max_customers + 1):
        yield ratios[:num_customers].copy()
        growth = num_customers - discounts[:num_customers]
        growth[1:] += 1 / ratios[1:num_customers]
        ratios[1:num_customers] *= growth[1:]
        ratios[1 : num_customers + 1] /= growth


def _sample_by_saddle_point(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts near the mode, using the approximation S(c, t + 1) / S(c, t) = psi / t.

    Here psi = (1 - (1 - z) ** discount) / discount is the generating function of table sizes, evaluated at the *z*
    where the mean size is c / t. It depends only on t / c, so it is precomputed as a lookup table.
    """
    log_odds = np.arange(40 / (1 - discount), -15, -0.01)
    log_z = -np.logaddexp(0, -log_odds)
    log_1mz = -np.logaddexp(0, log_odds)
    log_psi = np.log(-np.expm1(discount * log_1mz) / discount)
    log_table_ratio = log_psi - log_z + (1 - discount) * log_1mz
    log_spread = (
        log_table_ratio
        + (
            log_odds
            + np.log(1 - discount - np.expm1(-log_table_ratio) * np.exp(-log_odds))
        )
        / 2
    )
    modes = customer_counts * np.exp(
        np.interp(
            np.log(rates / customer_counts), log_table_ratio - log_psi, log_table_ratio
        )
    )
    samples = []
    for num_customers, rate, mode, uniform in zip(
        customer_counts, rates, modes, rng.random(len(modes))
    ):
        half_width = 6 * mode**0.5 + 10
        table_counts = np.arange(
            max(1, int(mode - half_width)),
            min(num_customers, int(mode + half_width)) + 1,
        )
        log_midpoints = np.log((table_counts + 0.5) / num_customers)
        mid_log_psi, mid_log_1mz, spread = (
            np.interp(log_midpoints, log_table_ratio, curve)
            for curve in (log_psi, log_1mz, log_spread)
        )
        # Damp the correction for table-size spread when a single table holds nearly all customers.
        damping = -np.expm1(-table_counts * np.exp(discount * mid_log_1mz))
        log_ratios = (
            mid_log_psi
            + np.log(rate / table_counts)
            - damping * np.gradient(np.append(spread[:-1], spread[-2]))
        )
        log_weights = np.cumsum(log_ratios) - log_ratios
        cum_weights = np.exp(log_weights - log_weights.max()).cumsum()
        samples.append(
            table_counts[cum_weights.searchsorted(uniform * cum_weights[-1])]
        )
    return np.array(samples)
