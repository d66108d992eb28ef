"""Numeric expressions with well-defined behaviour for missing values and empty groups."""

import json
from collections.abc import Mapping
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark includes NaN in counts and averages and sorts it above every number."""
    return F.when(~F.isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Unlike ``when``, this evaluates ``value`` only once."""
    return F.nullif(F.nullif(F.nanvl(value, F.lit(None)), F.lit(inf)), F.lit(-inf))


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def lookup_value(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in a small mapping of literals or columns, returning null if it is not found."""
    if not mapping:
        return F.lit(None)
    (first_key, first_value), *remaining_items = mapping.items()
    case_expr = F.when(key == first_key, first_value)
    for item_key, value in remaining_items:
        case_expr = case_expr.when(key == item_key, value)
    return case_expr


def lookup_struct(
    key: Column, records: Mapping[object, Mapping[str, object]], schema: str
) -> Column:
    """Look up ``key`` in a small mapping of constant structs, returning null if it is not found.

    One struct lookup generates far less code than a lookup per field. This matters because the JVM
    does not JIT-compile methods over 8,000 bytes, and interpreting them is many times slower.
    """
    structs = {
        item_key: F.from_json(F.lit(json.dumps(record)), schema)
        for item_key, record in records.items()
    }
    return lookup_value(key, structs) if structs else F.from_json(F.lit(None), schema)


def floor_percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded down, or null if the total is 0."""
    return _safe_int_divide(count * 100, total).cast("int")


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half-even to two decimals, or null if the total is 0.

    Both inputs are counts. Integer arithmetic detects rounding ties that floating-point division would miss.
    """
    basis_points = _safe_int_divide(count * 10_000, total)
    doubled_remainder = 2 * (count * 10_000 - basis_points * total)
    should_round_up = doubled_remainder + basis_points % 2 > total
    return (basis_points + should_round_up.cast("long")) / 100.0


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))
