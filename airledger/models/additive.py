"""Additive models with one learned effect per factor, fitted on aggregates only.

Gradient-based training would cache a feature vector per flight and make dozens of passes. Instead,
flights are scanned once per stage and aggregated map-side into one cell per combination of that
stage's levels. All further work runs on the cells, whose count is independent of flight volume.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from airledger.operators.joins import join_groups
from airledger.sources.scratch import Scratch
from airledger.sources.storage import Folder, read_parquet

_METADATA_FILE = "model.json"
# Keeps log odds finite when all flights in a very large group have the same outcome.
_EPSILON = 1e-9


class Factor(NamedTuple):
    """A categorical feature with one effect per level. Null is treated as its own level.

    Attributes:
        name: Identifies the factor's effects in the saved model.
        level: SQL expression for a row's level.
        half_trust: Smoothing strength, as the flight count at which a level's observed mean gets half the weight.
            Effects of rarer levels are shrunk towards zero; unseen levels have no effect.
        bands: Number of bins. If set, levels are the integers in ``range(bands)`` and effects are stored
            as a short list. Otherwise cardinality is unbounded and effects are stored as a table.
    """

    name: str
    level: str
    half_trust: float
    bands: int | None = None

    @property
    def column(self) -> str:
        """Name of the temporary column that holds the factor's level."""
        return f"{self.name}_level"


class AdditiveModel:
    """An additive model, persisted as a directory of metadata and effect tables.

    A ``logistic`` model predicts a probability, and its effects are additive in log odds.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        logistic: bool,
        base: float = 0.0,
        factors: Sequence[Sequence] = (),
        band_effects: dict[str, list[float]] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._logistic, self._base = logistic, base
        self._factors = [Factor(*factor) for factor in factors]
        self._band_effects = band_effects or {}

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        stages: Sequence[Sequence[Factor]],
        location: str,
        *,
        weight: str = "1",
        logistic: bool = False,
    ) -> "AdditiveModel":
        """Fit the SQL expression ``target`` on ``df`` and save the model to the new directory ``location``.

        Factors are fitted sequentially, each on the residuals of the previous ones. A row represents
        ``weight`` flights, and its target is their mean.
        """
        model = cls(df.sparkSession, location, logistic)
        with Scratch(df.sparkSession) as scratch:
            for stage in stages:
                cells = scratch.snapshot(model._cells(df, stage, target, weight))
                if not model._factors:
                    cells = model._fit_base(cells)
                for factor in stage:
                    cells = model._fit_factor(cells, factor)
        model._describe()
        return model

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "AdditiveModel":
        """Load the model that ``fit`` saved to ``location``."""
        return cls(
            spark,
            location,
            **json.loads(Folder(spark, location).read_text(_METADATA_FILE)),
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Append the prediction to ``df`` as ``output_col``. Predictions are never null."""
        scored = _with_levels(df, self._factors).withColumn("_score", lit(self._base))
        for factor in self._factors:
            scored = self._add_effect(scored, factor)
        return scored.withColumn(output_col, expr(self._prediction)).drop(
            "_score", *(f.column for f in self._factors)
        )

    def _cells(
        self, df: DataFrame, stage: Sequence[Factor], target: str, weight: str
    ) -> DataFrame:
        return (
            _with_levels(self.predict(df, "_expected"), stage)
            .groupBy(*(factor.column for factor in stage))
            .agg(
                expr(f"sum({weight}) AS flights"),
                expr(f"sum(({weight}) * ({target})) AS observed"),
                expr(self._score(f"sum(({weight}) * _expected) / sum({weight})")).alias(
                    "_score"
                ),
            )
        )

    def _fit_base(self, cells: DataFrame) -> DataFrame:
        target_sum, flight_count = (
            total or 0 for total in cells.groupBy().sum("observed", "flights").first()
        )
        if self._logistic:
            self._base = math.log((target_sum + 1) / (flight_count - target_sum + 1))
        else:
            self._base = target_sum / max(flight_count, 1)
        return cells.withColumn("_score", lit(self._base))

    def _fit_factor(self, cells: DataFrame, factor: Factor) -> DataFrame:
        expected = f"sum(flights * ({self._prediction})) / sum(flights)"
        smoothed = f"(sum(observed) + {factor.half_trust} * {expected}) / (sum(flights) + {factor.half_trust})"
        effect = expr(f"{self._score(smoothed)} - {self._score(expected)} AS effect")
        effects = cells.groupBy(factor.column).agg(effect)
        if factor.bands:
            effect_by_bin = dict(effects.collect())
            self._band_effects[factor.name] = [
                effect_by_bin.get(i, 0.0) for i in (*range(factor.bands), None)
            ]
        else:
            effects.write.parquet(self._folder.child(factor.name))
        self._factors.append(factor)
        return self._add_effect(cells, factor)

    def _add_effect(self, df: DataFrame, factor: Factor) -> DataFrame:
        if factor.bands:
            effects = ", ".join(
                f"{effect}D" for effect in self._band_effects[factor.name]
            )
            return df.withColumn(
                "_score",
                expr(
                    f"_score + array({effects})[nvl({factor.column}, {factor.bands})]"
                ),
            )
        schema = StructType([df.schema[factor.column]]).add("effect", "double")
        effects = read_parquet(
            self._spark, self._folder.child(factor.name), schema=schema
        )
        joined = join_groups(df, effects, [factor.column], "left")
        return joined.withColumn("_score", expr("_score + nvl(effect, 0)")).drop(
            "effect"
        )

    def _describe(self) -> None:
        metadata = {
            "logistic": self._logistic,
            "base": self._base,
            "factors": self._factors,
            "band_effects": self._band_effects,
        }
        self._folder.create_text(_METADATA_FILE, json.dumps(metadata, indent=2))

    def _score(self, prediction: str) -> str:
        if not self._logistic:
            return f"({prediction})"
        return f"ln(({prediction} + {_EPSILON}) / (1 - {prediction} + {_EPSILON}))"

    @property
    def _prediction(self) -> str:
        return "1 / (1 + exp(-_score))" if self._logistic else "_score"


def _with_levels(df: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{factor.level} AS {factor.column}" for factor in factors)
    )
