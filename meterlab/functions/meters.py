"""Meter type lookups, energy unit conversions and log transforms for the model target."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlab.domain import COMMON_UNITS, METER_TYPES, UNIT_FACTORS
from meterlab.functions.numeric import floor_at_zero, lookup_value


def meter_type(meter_col: str = "meter") -> Column:
    """Map a meter code to its type name, or null if the code is unknown."""
    return lookup_value(F.col(meter_col), METER_TYPES)


def is_known_meter(meter_col: str = "meter") -> Column:
    """Check whether a meter code is one of the four meter types."""
    return F.col(meter_col).isin(*METER_TYPES)


def convert_units(value: Column, source_unit: str, target_unit: str) -> Column:
    """Convert an energy value between units. Supported units are ``kbtu``, ``kwh`` and ``ton``."""
    if (source_unit, target_unit) not in UNIT_FACTORS:
        raise ValueError(f"cannot convert {source_unit!r} to {target_unit!r}")
    return value * UNIT_FACTORS[source_unit, target_unit]


def to_common_units(
    value: Column, meter_col: str = "meter", reports_kbtu_col: str = "reports_kbtu"
) -> Column:
    """Convert a reading to kWh (electricity) or tons (chilled water) if its site reports in kBTU."""
    converted = {
        code: convert_units(value, "kbtu", unit) for code, unit in COMMON_UNITS.items()
    }
    return F.coalesce(
        F.when(F.col(reports_kbtu_col), lookup_value(F.col(meter_col), converted)),
        value,
    )


def to_site_units(
    value: Column, meter_col: str = "meter", reports_kbtu_col: str = "reports_kbtu"
) -> Column:
    """Convert a value back to its site's reporting unit; the reverse of ``to_common_units``."""
    converted = {
        code: convert_units(value, unit, "kbtu") for code, unit in COMMON_UNITS.items()
    }
    return F.coalesce(
        F.when(F.col(reports_kbtu_col), lookup_value(F.col(meter_col), converted)),
        value,
    )


def to_log_scale(reading: Column) -> Column:
    """Compute the model target ln(1 + reading), so that squared loss penalizes relative error."""
    return F.log1p(reading)


def from_log_scale(prediction: Column) -> Column:
    """Convert a log-scale prediction back to consumption, clipped at zero."""
    return F.expm1(floor_at_zero(prediction))
