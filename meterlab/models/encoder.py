"""Feature encoder that converts feature rows to numeric model inputs, fitted per meter type.

It pools rare primary uses, target-encodes use and country, and standardises every feature.
Its state is a single long-format table, so it can be saved, inspected and joined like any other:

=========  ==============  =========  ==========================================
kind       feature         label      value
=========  ==============  =========  ==========================================
code       use or country  the label  the label's mean target
mean, std  any             empty      the feature's moments, after encoding
default    ``target``      empty      the mean target, for labels without a code
=========  ==============  =========  ==========================================
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.functions.numeric import lookup_struct
from meterlab.operators import encoding
from meterlab.operators.joins import join_dimension
from meterlab.storage.scratch import materialize
from meterlab.storage.store import TableStore

STATE_SCHEMA = "meter int, kind string, feature string, label string, value double"

_STATE_TABLE = "encoder_state"
_GROUP_KEYS = ("meter",)


def fit_label_codes(df: DataFrame, target_col: str) -> DataFrame:
    """Compute the state's ``code`` rows: the mean target per country and per primary use, with rare uses pooled."""
    totals_df = materialize(
        encoding.aggregate_label_totals(
            df, [*_GROUP_KEYS, "primary_use", "country"], target_col
        )
    )
    pooled_df = encoding.pool_rare_labels(
        totals_df, _GROUP_KEYS, "primary_use"
    ).unionByName(totals_df.drop("primary_use"), allowMissingColumns=True)
    codes_df = encoding.fit_target_encoding(
        pooled_df, _GROUP_KEYS, ["primary_use", "country"]
    )
    return codes_df.select(
        *_GROUP_KEYS,
        F.lit("code").alias("kind"),
        "feature",
        "label",
        F.col("code").alias("value"),
    )


class Encoder:
    """Encodes feature rows using a fitted state table.

    Each meter type has two moments per feature and, with rare uses pooled, at most 21 use codes, so these are
    inlined as literals in the query plan. Country cardinality is unbounded, so country codes are joined instead.
    """

    def __init__(self, state: DataFrame):
        self.state = state
        is_country_code = (F.col("kind") == "code") & (F.col("feature") == "country")
        self._country_codes = state.filter(is_country_code).selectExpr(
            "meter", "label AS country", "value AS _code"
        )
        self._constants = defaultdict(lambda: {"use_codes": {}})
        for row in sorted(state.filter(~is_country_code).collect()):
            if row.kind == "code":
                self._constants[row.meter]["use_codes"][row.label] = row.value
            else:
                self._constants[row.meter][f"{row.kind}_{row.feature}"] = row.value

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], store: TableStore) -> Encoder:
        """Fit on rows with a ``target`` and all ``features``, save the state, and return an encoder backed by it."""
        codes_df = materialize(fit_label_codes(df, "target"))
        scaler_df = encoding.fit_scaler(
            cls(codes_df).encode(df), _GROUP_KEYS, [*features, "target"]
        )
        moments_df = scaler_df.unpivot(
            [*_GROUP_KEYS, "feature"], ["mean", "std"], "kind", "value"
        )
        kind = F.col("kind")
        is_target = F.col("feature") == "target"
        constants_df = moments_df.filter(~is_target | (kind == "mean")).withColumns(
            {"kind": F.when(is_target, "default").otherwise(kind), "label": F.lit("")}
        )
        return cls(store.write(_STATE_TABLE, codes_df.unionByName(constants_df)))

    @classmethod
    def load(cls, store: TableStore) -> Encoder:
        return cls(store.read(_STATE_TABLE, STATE_SCHEMA))

    def save(self, store: TableStore) -> None:
        store.write(_STATE_TABLE, self.state)

    @property
    def meters(self) -> list[int]:
        """The meter codes that have fitted state."""
        return list(self._constants)

    def encode(self, df: DataFrame, scaled_features: Sequence[str] = ()) -> DataFrame:
        """Target-encode primary use and country, then standardise ``scaled_features``.

        A use without a code falls back to the ``Rare`` code, then to the meter's mean target. A country without
        a code falls back to the mean target directly. Nulls are preserved, and meters without state yield nulls.
        """
        moment_fields = "".join(
            f", `mean_{name}` double, `std_{name}` double" for name in scaled_features
        )
        schema = f"use_codes map<string, double>, default_target double{moment_fields}"
        use_codes = F.col("_own.use_codes")
        default = F.col("_own.default_target")
        codes = {
            "primary_use": F.coalesce(
                use_codes[F.col("primary_use")], use_codes[encoding.RARE_LABEL], default
            ),
            "country": F.coalesce("_code", default),
        }
        return (
            join_dimension(df, self._country_codes, [*_GROUP_KEYS, "country"])
            .withColumn("_own", lookup_struct(F.col("meter"), self._constants, schema))
            .withColumns(
                {name: F.when(F.isnotnull(name), code) for name, code in codes.items()}
            )
            .withColumns(
                {
                    name: F.expr(f"(`{name}` - _own.`mean_{name}`) / _own.`std_{name}`")
                    for name in scaled_features
                }
            )
            .select(df.columns)
        )
