"""Fitting and evaluating several named models for each meter type."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.frames import aggregate_by_label
from meterlab.functions.meters import to_log_scale
from meterlab.functions.numeric import floor_at_zero
from meterlab.models.encoder import Encoder
from meterlab.models.linear import compute_regression_per_meter
from meterlab.models.release import LASSO, Release
from meterlab.models.trees import (
    BoostedFit,
    BoostingSettings,
    fit_boosted,
    fit_with_chosen_rounds,
    in_fitting_order,
)
from meterlab.operators.readings import assign_split
from meterlab.session import run_concurrently_by_key, run_concurrently
from meterlab.storage.scratch import materialize
from meterlab.storage.store import TableStore

# Either settings shared by all meter types, or settings per meter code, as returned by a hyperparameter search.
Tuning = BoostingSettings | Mapping[int, BoostingSettings]

# Minimum training rows a meter needs before some are held out to select the number of boosting rounds.
_MIN_ROWS_FOR_HOLDOUT = 50

# Boosted fits keyed by model name, then by meter code.
Fits = Mapping[str, Mapping[int, BoostedFit]]


@dataclass(frozen=True)
class Experiment:
    """Unencoded rows with a ``split``, a ``target`` and all ``features``, and the encoder fitted on ``train``."""

    rows: DataFrame
    features: Sequence[str]
    encoder: Encoder
    _final_fits: dict[tuple[int, BoostingSettings], BoostedFit] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def prepare(
        cls, df: DataFrame, features: Sequence[str], split: Column, store: TableStore
    ) -> Experiment:
        """Materialize a training table partitioned by meter type, then fit and save the encoder on complete rows.

        Rows with a null feature are excluded, and their count per meter is written to ``dropped_rows``.
        """
        target = to_log_scale(F.col("meter_reading")).alias("target")
        labelled_df = df.select(
            "row_id", "meter", split.alias("split"), target, *features
        )
        # Without a stored flag, every later scan would read all features only to find the complete rows.
        stored_df = materialize(
            labelled_df.withColumn("_complete", has_all_features(features)),
            ["meter"],
            codec="zstd",
        )
        complete_df = stored_df.filter("_complete").drop("_complete")
        count_exprs = (
            F.count("*").alias("row_count"),
            F.count_if(~F.col("_complete")).alias("dropped_rows"),
        )
        encoder, _ = run_concurrently(
            store.spark,
            lambda: Encoder.fit(filter_by_split(complete_df, "train"), features, store),
            lambda: store.write(
                "dropped_rows", stored_df.groupBy("meter").agg(*count_exprs)
            ),
        )
        return cls(complete_df, features, encoder)

    @cached_property
    def matrix(self) -> DataFrame:
        """The encoded rows of all splits, excluding meters without training rows."""
        return self.encoder.encode(
            self.rows.filter(F.col("meter").isin(self.encoder.meters)), self.features
        )

    @cached_property
    def row_counts(self) -> dict[int, dict[str, int]]:
        """The number of ``train`` and ``validation`` rows for each meter that has training rows."""
        splits = ("train", "validation")
        counts_df = self.rows.groupBy("meter").agg(
            *(F.count_if(F.col("split") == name).alias(name) for name in splits)
        )
        return {
            row.meter: {name: row[name] for name in splits}
            for row in sorted(counts_df.collect())
            if row.train
        }

    def boosting_input(self, meter: int) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields one meter type's cached train and validation rows."""
        train_validation_df = filter_by_split(
            self.matrix, "train", "validation"
        ).filter(F.col("meter") == meter)
        return in_fitting_order(
            train_validation_df.drop("meter"), sum(self.row_counts[meter].values())
        )

    def boost(self, model_settings: Mapping[str, Tuning], **options) -> Fits:
        """Fit the boosted models concurrently, each on the training rows of every meter it has settings for.

        ``options`` are forwarded to ``fit_boosted``.
        """

        def fit_meter(
            meter: int, meter_settings: Mapping[str, BoostingSettings]
        ) -> dict[str, BoostedFit]:
            fits = {
                name: self._final_fits.get((meter, settings))
                for name, settings in meter_settings.items()
            }
            if pending := [name for name in meter_settings if fits[name] is None]:
                with self.boosting_input(meter) as df:
                    fit = partial(fit_boosted, df, self.features, **options)
                    fits |= run_concurrently_by_key(
                        df.sparkSession, pending, lambda name: fit(meter_settings[name])
                    )
            return fits

        return self._for_each_meter(model_settings, fit_meter)

    def with_chosen_rounds(
        self, model_settings: Mapping[str, Tuning]
    ) -> dict[str, Tuning]:
        """Return settings for the full training set, with rounds selected by early stopping on a holdout from it.

        The final models are trained at the same time and cached, so ``boost`` and ``fit`` can reuse them.
        """
        has_enough_rows = F.col("meter").isin(
            [
                m
                for m, counts in self.row_counts.items()
                if counts["train"] >= _MIN_ROWS_FOR_HOLDOUT
            ]
        )
        is_held_out = (
            has_enough_rows
            & (F.col("split") == "train")
            & (assign_split() == "validation")
        )
        split = F.when(is_held_out, "validation").otherwise(F.col("split"))
        tuning_experiment = replace(self, rows=self.rows.withColumn("split", split))

        def fit_meter(
            meter: int, meter_settings: Mapping[str, BoostingSettings]
        ) -> dict[str, BoostedFit]:
            with self.boosting_input(meter) as df, tuning_experiment.boosting_input(
                meter
            ) as tuning_df:
                fit = partial(fit_with_chosen_rounds, df, tuning_df, self.features)
                return run_concurrently_by_key(
                    df.sparkSession,
                    meter_settings,
                    lambda name: fit(meter_settings[name]),
                )

        early_stopping_settings = {
            name: tuning
            for name, tuning in model_settings.items()
            if _uses_early_stopping(tuning)
        }
        fits = tuning_experiment._for_each_meter(early_stopping_settings, fit_meter)
        self._final_fits.update(
            {
                (m, fit.settings): fit
                for model_fits in fits.values()
                for m, fit in model_fits.items()
            }
        )
        return {
            **model_settings,
            **{
                name: {m: fit.settings for m, fit in fits[name].items()}
                for name in fits
            },
        }

    def _for_each_meter(
        self, model_settings: Mapping[str, Tuning], fit_meter: Callable
    ) -> Fits:
        """Call ``fit_meter`` concurrently for each meter that has settings, passing them keyed by model name."""
        settings_by_model = {
            name: (
                tuning
                if isinstance(tuning, Mapping)
                else dict.fromkeys(self.row_counts, tuning)
            )
            for name, tuning in model_settings.items()
        }
        settings_by_meter = {
            meter: {
                name: settings[meter]
                for name, settings in settings_by_model.items()
                if meter in settings
            }
            for meter in self.row_counts
        }
        fits = run_concurrently_by_key(
            self.matrix.sparkSession,
            filter(settings_by_meter.get, settings_by_meter),
            lambda meter: fit_meter(meter, settings_by_meter[meter]),
        )
        return {
            name: {
                meter: meter_fits[name]
                for meter, meter_fits in fits.items()
                if name in meter_fits
            }
            for name in model_settings
        }

    def fit(
        self,
        model_settings: Mapping[str, Tuning],
        lasso_penalty: float | None = None,
        version: str | None = None,
    ) -> Release:
        """Fit each boosted model, and a lasso if a penalty is given, on each meter's training rows."""
        return self.release(self.boost(model_settings), lasso_penalty, version)

    def release(
        self, fits: Fits, lasso_penalty: float | None = None, version: str | None = None
    ) -> Release:
        """Build a release from ``fits``, plus a lasso if a penalty is given. ``version`` defaults to the current time."""
        problems = (
            {}
            if lasso_penalty is None
            else compute_regression_per_meter(
                filter_by_split(self.matrix, "train"), self.features
            )
        )
        lassos = {
            meter: problem.lasso(lasso_penalty) for meter, problem in problems.items()
        }
        version = version or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
        return Release(
            features=self.features,
            encoder=self.encoder,
            versions=dict.fromkeys(sorted(set(lassos).union(*fits.values())), version),
            lassos=lassos,
            ensembles={
                name: {meter: fit.nodes for meter, fit in model_fits.items()}
                for name, model_fits in fits.items()
            },
            settings={
                name: {meter: fit.settings for meter, fit in model_fits.items()}
                for name, model_fits in fits.items()
            },
        )


def _uses_early_stopping(tuning: Tuning) -> bool:
    return any(
        settings.patience
        for settings in (tuning.values() if isinstance(tuning, Mapping) else [tuning])
    )


def has_all_features(features: Sequence[str]) -> Column:
    """Return a boolean column that is true when every feature is non-null."""
    return ~F.array_contains(F.array(*map(F.isnull, features)), True)


def filter_by_split(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(F.col("split").isin(*splits))


def rmse(prediction: Column) -> Column:
    """Return the RMSE against ``target``. Since the target is log-scaled, this is the RMSLE of the readings."""
    return F.sqrt(F.avg((prediction - F.col("target")) ** 2))


def evaluate_by_split(
    release: Release, df: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` and ``rmse`` per meter, model and split, over the unencoded rows that can be scored.

    Negative boosted predictions are clipped to 0 first. The linear baseline is evaluated without clipping.
    """
    scorable_df = df.dropna(subset=list(release.features)).filter(
        F.col("meter").isin(list(release.versions))
    )
    metric_exprs = {
        name: {
            "row_count": F.count("*"),
            "rmse": rmse(F.col(name) if name == LASSO else floor_at_zero(F.col(name))),
        }
        for name in model_names
    }
    metrics_df = aggregate_by_label(
        release.predict(scorable_df, model_names),
        "model",
        metric_exprs,
        by=["meter", "split"],
    )
    return metrics_df.select("meter", "model", "split", "row_count", "rmse")
