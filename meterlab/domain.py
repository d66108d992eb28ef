"""Metering domain definitions: meter types, units, weather measures and feature lists."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from math import inf
from typing import Self

# Energy type for each meter code.
METER_TYPES = {0: "electricity", 1: "chilledwater", 2: "steam", 3: "hotwater"}
ELECTRICITY = 0

# Energy unit conversion factors. They are rounded, so they are not exact inverses.
UNIT_FACTORS = {
    ("kbtu", "kwh"): 0.2931,
    ("kwh", "kbtu"): 3.4118,
    ("kbtu", "ton"): 0.0833,
    ("ton", "kbtu"): 12.0,
}

# Units used for modelling the meter types that some sites record in kBTU.
COMMON_UNITS = {0: "kwh", 1: "ton"}

# Group labels for countries with too few sites to model separately.
COUNTRY_GROUPS = {"UK": "EU", "IE": "EU"}

WEATHER_MEASURES = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)

# Interpolation method for each modelled measure. Temperature and pressure vary smoothly, but wind
# does not. Cloud coverage and precipitation have too many missing values to be worth imputing.
WEATHER_FILL_METHODS = {
    "air_temperature": "cubic",
    "dew_temperature": "cubic",
    "sea_level_pressure": "cubic",
    "wind_direction": "linear",
    "wind_speed": "linear",
}
MODELLED_MEASURES = tuple(WEATHER_FILL_METHODS)

# Inclusive ranges of plausible values: degrees Celsius, hPa, m/s and compass degrees.
WEATHER_BOUNDS = {
    "air_temperature": (-95.0, 95.0),
    "dew_temperature": (-95.0, 95.0),
    "sea_level_pressure": (800.0, 1100.0),
    "wind_speed": (0.0, inf),
    "wind_direction": (0.0, 360.0),
}
METER_BOUNDS = {"meter": (min(METER_TYPES), max(METER_TYPES))}

BUILDING_MEASURES = ("square_feet", "year_built", "floor_count")

# Readings more than this many interquartile ranges above the third quartile indicate faulty meters.
OUTLIER_MULTIPLIER = 50.0

# Buildings built in or after this year were still under construction during the history period.
CONSTRUCTION_CUTOFF_YEAR = 2016

# Features for the models that are tuned and compared on held-out readings.
MODEL_FEATURES = (
    "air_temperature",
    "rel_humidity",
    "sea_level_pressure",
    "wind_speed",
    "wind_direction_x",
    "wind_direction_y",
    "primary_use",
    "square_feet",
    "year_built",
    "missing_year",
    "country",
    "dayofyear",
    "hour",
    "is_weekend",
    "is_holiday",
)

# Features for the released models.
SCORING_FEATURES = (
    "building_id",
    "primary_use",
    "square_feet",
    "year_built",
    "country",
    "dayofyear",
    "hour",
    "is_weekend",
    "is_holiday",
    "rel_humidity",
    "dew_temperature",
    "sea_level_pressure",
    "wind_speed",
    "wind_direction_y",
)

# Features for the models that are trained on the full history to forecast a later period.
FORECAST_FEATURES = (*SCORING_FEATURES, "missing_year", "wind_direction_x")

MODELS = ("lasso", "boost_a", "boost_b")

# Weights of boost_a and boost_b in each blend.
BLENDS = {
    "blend_50_50": (0.5, 0.5),
    "blend_40_60": (0.4, 0.6),
    "blend_25_75": (0.25, 0.75),
}


@dataclass(frozen=True)
class Period:
    """An inclusive range of hourly, timezone-naive timestamps."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if bound.tzinfo or bound.minute or bound.second or bound.microsecond:
                raise ValueError(
                    f"a period is bounded by whole hours without a zone, not {bound}"
                )
        if self.end < self.start:
            raise ValueError(
                f"the period ends at {self.end}, before its start at {self.start}"
            )

    @classmethod
    def spanning(cls, *timestamps: datetime) -> Self:
        """Return the period from the earliest to the latest timestamp, both truncated to the hour."""
        return cls(
            *(
                agg(timestamps).replace(minute=0, second=0, microsecond=0)
                for agg in (min, max)
            )
        )

    @property
    def hours(self) -> int:
        return (self.end - self.start) // timedelta(hours=1) + 1
