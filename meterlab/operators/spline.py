"""Vectorized cubic spline interpolation for multiple series concatenated in one array. Runs on executors."""

import numpy as np


def spline_fill(
    series_ids: np.ndarray, times: np.ndarray, values: np.ndarray, cubic: bool = True
) -> np.ndarray:
    """Interpolate the NaNs in ``values``. Rows must be sorted by series ID, then by strictly increasing time.

    A cubic spline is the linear interpolation between two knots plus a correction based on their second
    derivatives. Without that term, the same code handles linear fills, short series and leading or trailing gaps.
    """
    knots = np.flatnonzero(~np.isnan(values))
    gaps = np.flatnonzero(np.isnan(values))
    # Pad both ends with a sentinel (series ID -1) so that every gap and every knot has two neighbours.
    knot_series = np.pad(series_ids[knots], 1, constant_values=-1)
    x = np.pad(times[knots], 1)
    y = np.pad(values[knots], 1)
    left = np.searchsorted(knots, gaps)
    has_left = knot_series[left] == series_ids[gaps]
    has_right = knot_series[left + 1] == series_ids[gaps]
    filled = values.copy()
    filled[gaps] = np.select([has_left, has_right], [y[left], y[left + 1]], np.nan)

    gaps = gaps[has_left & has_right]
    left = left[has_left & has_right]
    width = x[left + 1] - x[left]
    w_right = (times[gaps] - x[left]) / width
    filled[gaps] += (y[left + 1] - y[left]) * w_right
    if cubic:
        d2y = _solve_second_derivatives(knot_series, x, y)
        w_left = 1 - w_right
        filled[gaps] += (
            ((w_left**3 - w_left) * d2y[left] + (w_right**3 - w_right) * d2y[left + 1])
            * width**2
            / 6
        )
    return filled


def _solve_second_derivatives(
    knot_series: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Solve for the second derivatives at the knots. They are all 0 for a series with fewer than four knots.

    The not-a-knot boundary condition makes the third derivative constant across the first two intervals
    of a series, and across the last two. This leaves a tridiagonal system for the interior knots.
    """
    is_interior = np.pad(
        (knot_series[:-2] == knot_series[1:-1])
        & (knot_series[2:] == knot_series[1:-1]),
        1,
    )
    idx = np.flatnonzero(
        is_interior & (np.roll(is_interior, 1) | np.roll(is_interior, -1))
    )
    is_first = ~is_interior[idx - 1]
    is_last = ~is_interior[idx + 1]
    dx_prev = x[idx] - x[idx - 1]
    dx_next = x[idx + 1] - x[idx]
    first_ratio = is_first * dx_prev / dx_next
    last_ratio = is_last * dx_next / dx_prev
    rhs = 6 * ((y[idx + 1] - y[idx]) / dx_next - (y[idx] - y[idx - 1]) / dx_prev)
    d2y = np.zeros(len(x))
    d2y[idx] = _solve_tridiagonal(
        below=~is_first * dx_prev - dx_next * last_ratio,
        diagonal=(dx_prev + dx_next) * (2 + first_ratio + last_ratio),
        above=~is_last * dx_next - dx_prev * first_ratio,
        values=np.where(np.isfinite(rhs), rhs, 0.0),
    )
    for edge_idx, ratio, step in (
        (idx[is_first], first_ratio[is_first], -1),
        (idx[is_last], last_ratio[is_last], 1),
    ):
        d2y[edge_idx + step] = d2y[edge_idx] + ratio * (
            d2y[edge_idx] - d2y[edge_idx - step]
        )
    return d2y


def _solve_tridiagonal(
    below: np.ndarray, diagonal: np.ndarray, above: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Solve a tridiagonal system by cyclic reduction, doubling the stride until the off-diagonals are zero."""
    stride = 1
    while below.any() or above.any():
        lower_factor = -below / np.roll(diagonal, stride)
        upper_factor = -above / np.roll(diagonal, -stride)
        diagonal = (
            diagonal
            + lower_factor * np.roll(above, stride)
            + upper_factor * np.roll(below, -stride)
        )
        values = (
            values
            + lower_factor * np.roll(values, stride)
            + upper_factor * np.roll(values, -stride)
        )
        below = lower_factor * np.roll(below, stride)
        above = upper_factor * np.roll(above, -stride)
        stride *= 2
    return values / diagonal
