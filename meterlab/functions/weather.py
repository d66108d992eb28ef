"""Features derived from weather observations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlab.functions.numeric import finite_or_null


def vapour_pressure(celsius: Column) -> Column:
    """Compute saturation vapour pressure in hPa using the Magnus-Tetens formula."""
    return 6.11 * F.pow(10.0, F.try_divide(7.5 * celsius, 237.3 + celsius))


def relative_humidity(air_temperature: Column, dew_temperature: Column) -> Column:
    """Compute relative humidity in percent, or null where undefined. The result is not capped at 100."""
    humidity = F.try_divide(
        100 * vapour_pressure(dew_temperature), vapour_pressure(air_temperature)
    )
    return finite_or_null(humidity)


def wind_components(direction: Column) -> tuple[Column, Column]:
    """Encode a compass direction cyclically as (cos, sin), so that 350 and 10 degrees are close.

    Stations report 0 for calm and 360 for north, so 0 maps to (0, 0).
    """
    angle = F.radians(direction)
    zero_if_calm = F.when(direction == 0, 0.0)
    return zero_if_calm.otherwise(F.cos(angle)), zero_if_calm.otherwise(F.sin(angle))


def derive_weather_features() -> dict[str, Column]:
    """Derive humidity and wind components from the standard measures, for use with ``withColumns``."""
    x, y = wind_components(F.col("wind_direction"))
    humidity = relative_humidity(F.col("air_temperature"), F.col("dew_temperature"))
    return {"rel_humidity": humidity, "wind_direction_x": x, "wind_direction_y": y}
