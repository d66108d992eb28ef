"""Synthetic sites, buildings and models, small enough to calculate predictions by hand."""

import json

from meterlab.domain import SCORING_FEATURES

# Site 1 reports in kBTU. Site 2 uses site 1 as its donor for pressure data.
SITES = [(1, 0, "US", -5, True, None), (2, 0, "UK", 0, False, 1)]
BUILDINGS = [(10, 1, "Shop", 1000, 1990.0, 1.0), (20, 2, "Shop", 2000, None, None)]

NEW_YEAR_MS = 1_483_228_800_000
HOUR_MS = 3_600_000


def _make_stump(
    tree_id: int, feature: str, threshold: float, le_value: float, gt_value: float
) -> list[dict]:
    return [
        {"tree": tree_id, "node": 7, "leaf_value": gt_value},
        {
            "tree": tree_id,
            "node": 0,
            "feature": feature,
            "threshold": threshold,
            "le_node": 3,
            "gt_node": 7,
        },
        {"tree": tree_id, "node": 3, "leaf_value": le_value},
    ]


def _make_bundle(name: str, meter: int) -> tuple:
    """Build a model bundle with known predictions.

    The lasso predicts 1, plus 0.5 on holidays. ``boost_a`` predicts 1 plus the meter code, adding 1 after
    noon and 0.25 above 1005 hPa. ``boost_b`` always predicts a negative value.
    """
    features = [
        {
            "feature": feature,
            "mean": 0.0,
            "std": 1.0,
            "lasso_weight": 0.5 * (feature == "is_holiday"),
        }
        for feature in reversed(SCORING_FEATURES)
    ]
    trees_a = _make_stump(0, "hour", 12.0, 1.0 + meter, 2.0 + meter) + _make_stump(
        1, "sea_level_pressure", 1005.0, 0.0, 0.25
    )
    trees_b = [{"tree": 0, "node": 0, "leaf_value": -1.0}]
    use_codes = [{"label": "Rare", "code": 1.0}]
    country_codes = [{"label": "US", "code": 1.0}]
    return (
        name,
        meter,
        "2.0.0",
        use_codes,
        country_codes,
        1.0,
        features,
        1.0,
        trees_a,
        trees_b,
    )


BUNDLES = [_make_bundle("electricity", 0), _make_bundle("chilledwater", 1)]


def _make_payload(**columns: list) -> dict:
    return {name: dict(enumerate(values)) for name, values in columns.items()}


def make_meter_payload(*rows: tuple) -> dict:
    """Build a meter payload from (building, meter, hours after New Year) tuples."""
    building_ids, meters, hour_offsets = zip(*rows)
    return _make_payload(
        building_id=building_ids,
        meter=meters,
        timestamp=[NEW_YEAR_MS + offset * HOUR_MS for offset in hour_offsets],
    )


def make_weather_payload(*rows: tuple) -> dict:
    """Build a weather payload from (site, hours after New Year in UTC, pressure) tuples.

    The other measures use a constant, in-range default.
    """
    site_ids, hour_offsets, pressures = zip(*rows)
    defaults = dict.fromkeys(
        ("air_temperature", "dew_temperature", "wind_speed", "wind_direction"),
        [5.0] * len(rows),
    )
    timestamps = [NEW_YEAR_MS + offset * HOUR_MS for offset in hour_offsets]
    return _make_payload(
        site_id=site_ids, timestamp=timestamps, sea_level_pressure=pressures, **defaults
    )


def make_request_body(meter: object, weather: object) -> str:
    return json.dumps({"meter": meter, "weather": weather})
