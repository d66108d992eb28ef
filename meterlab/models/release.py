"""Model releases: all artifacts needed for scoring, either trained here or loaded from a bundle table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterlab.domain import SCORING_FEATURES
from meterlab.frames import create_small_df, union_all
from meterlab.functions.numeric import lookup_value
from meterlab.models.encoder import STATE_SCHEMA, Encoder
from meterlab.models.ensemble import NODE_SCHEMA, predict_ensemble
from meterlab.models.linear import LinearModel, linear_prediction
from meterlab.models.trees import SETTINGS_SCHEMA, BoostingSettings
from meterlab.session import run_concurrently_by_key, run_concurrently
from meterlab.storage.store import TableStore

LASSO = "lasso"

_TABLE_SCHEMAS = {
    "manifest": "features array<string>, ensembles array<string>, versions map<int, string>",
    "lassos": "meter int, intercept double, weights array<double>",
    "settings": f"model string, meter int, {SETTINGS_SCHEMA}",
}
_TREES_SCHEMA = f"model string, meter int, {NODE_SCHEMA}"


@dataclass(frozen=True)
class Release:
    """A feature list and encoder, plus each meter code's version, lasso model, named ensembles and settings."""

    features: Sequence[str]
    encoder: Encoder
    versions: Mapping[int, str]
    lassos: Mapping[int, LinearModel]
    ensembles: Mapping[str, Mapping[int, pa.Table]]
    settings: Mapping[str, Mapping[int, BoostingSettings]] = field(default_factory=dict)

    def version(self, shared_meter: int | None = None) -> Column:
        """Return the model version for each row's meter, or for ``shared_meter`` if set; null if it has no models."""
        return lookup_value(
            F.col("meter") if shared_meter is None else F.lit(shared_meter),
            self.versions,
        ).cast("string")

    def predict(
        self, df: DataFrame, model_names: Sequence[str], shared_meter: int | None = None
    ) -> DataFrame:
        """Encode the features of ``df`` and add a raw, log-scale prediction column for each named model.

        A prediction is null if a feature is null or the meter has no models. If ``shared_meter`` is set,
        that meter's models score every row, but each row is still encoded for its own meter.
        """
        if missing_models := [name for name in model_names if not self._has(name)]:
            raise ValueError(f"the release has no model named {missing_models[0]!r}")
        meter = F.col("meter") if shared_meter is None else F.lit(shared_meter)
        predictions = {
            name: (
                linear_prediction(self.lassos, meter, self.features)
                if name == LASSO
                else predict_ensemble(self.ensembles[name], meter, self.features)
            )
            for name in model_names
        }
        return self.encoder.encode(df, self.features).withColumns(predictions)

    def save(self, store: TableStore) -> str:
        """Write the release as plain tables and return its path. It is committed only after all writes succeed."""
        records = {
            "manifest": [
                (list(self.features), list(self.ensembles), dict(self.versions))
            ],
            "lassos": [
                (meter, m.intercept, [m.weights[f] for f in self.features])
                for meter, m in self.lassos.items()
            ],
            "settings": [
                (name, meter, *astuple(by_meter[meter]))
                for name, by_meter in self.settings.items()
                for meter in by_meter
            ],
        }
        spark = store.spark
        dfs = {
            name: create_small_df(spark, records[name], _TABLE_SCHEMAS[name])
            for name in records
        }
        tree_dfs = (
            spark.createDataFrame(nodes).withColumns(
                {"model": F.lit(name), "meter": F.lit(meter)}
            )
            for name, by_meter in self.ensembles.items()
            for meter, nodes in by_meter.items()
        )
        with store.new_version("release") as path:
            release_store = TableStore(spark, path)
            release_store.write_all(
                {
                    **dfs,
                    "trees": union_all(
                        [create_small_df(spark, [], _TREES_SCHEMA), *tree_dfs]
                    ),
                }
            )
            self.encoder.save(release_store)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Release:
        """Load a self-contained release from ``path``."""
        store = TableStore(spark, path)
        records = run_concurrently_by_key(
            spark,
            _TABLE_SCHEMAS,
            lambda name: store.read(name, _TABLE_SCHEMAS[name]).collect(),
        )
        ((features, ensemble_names, versions),) = records["manifest"]
        lassos = {
            meter: LinearModel(intercept, dict(zip(features, weights)))
            for meter, intercept, weights in records["lassos"]
        }
        trees = store.read("trees", _TREES_SCHEMA).toArrow()
        ensembles = {name: {} for name in ensemble_names}
        for key in trees.group_by(["model", "meter"]).aggregate([]).to_pylist():
            nodes = trees.filter(
                (pc.field("model") == key["model"])
                & (pc.field("meter") == key["meter"])
            )
            ensembles[key["model"]][key["meter"]] = nodes.drop_columns(list(key))
        settings = {name: {} for name in ensemble_names}
        for name, meter, *values in records["settings"]:
            settings[name][meter] = BoostingSettings(*values)
        return cls(features, Encoder.load(store), versions, lassos, ensembles, settings)

    @classmethod
    def from_bundles(cls, df: DataFrame) -> Release:
        """Build a release from a bundle table, which has one row per meter type."""
        tree_columns = {"boost_a": "trees_a", "boost_b": "trees_b"}
        bundles, trees = run_concurrently(
            df.sparkSession,
            df.drop(*tree_columns.values()).collect,
            df.select("meter", *tree_columns.values()).toArrow,
        )
        state_df = create_small_df(
            df.sparkSession,
            [row for b in bundles for row in _encoder_state_rows(b)],
            STATE_SCHEMA,
        )
        return cls(
            features=SCORING_FEATURES,
            encoder=Encoder(state_df),
            versions={b.meter: b.model_version for b in bundles},
            lassos={
                b.meter: LinearModel(
                    b.lasso_intercept, {f.feature: f.lasso_weight for f in b.features}
                )
                for b in bundles
            },
            ensembles={
                name: {
                    meter.as_py(): pa.Table.from_struct_array(nodes.values)
                    for meter, nodes in zip(trees[0], trees[column])
                }
                for name, column in tree_columns.items()
            },
        )

    def _has(self, name: str) -> bool:
        return (
            self.lassos.keys() == self.versions.keys()
            if name == LASSO
            else name in self.ensembles
        )


def _encoder_state_rows(bundle: Row) -> Iterator[tuple]:
    yield bundle.meter, "default", "target", "", bundle.default_code
    for feature, codes in (
        ("primary_use", bundle.use_codes),
        ("country", bundle.country_codes),
    ):
        for label, code in codes:
            yield bundle.meter, "code", feature, label, code
    for feature in bundle.features:
        yield bundle.meter, "mean", feature.feature, "", feature.mean
        yield bundle.meter, "std", feature.feature, "", feature.std
