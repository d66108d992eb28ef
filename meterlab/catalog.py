"""Registry of jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlab.plans import (
    buildings,
    consumption,
    features,
    forecasting,
    ingestion,
    outliers,
    preparation,
    quality,
    requests,
    scoring,
    selection,
    training,
    weather,
)
from meterlab.streaming import readings as streaming_readings
from meterlab.streaming import scoring as streaming_scoring
from meterlab.streaming import weather as streaming_weather

JOB_MODULES = (
    ingestion,
    quality,
    outliers,
    consumption,
    buildings,
    weather,
    preparation,
    features,
    selection,
    training,
    scoring,
    forecasting,
    requests,
    streaming_readings,
    streaming_weather,
    streaming_scoring,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
