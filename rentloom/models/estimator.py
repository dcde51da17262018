"""Regression with hierarchical location effects, used to estimate fair rents and impute sizes.

The log of the target is modelled as a ridge regression on unit features plus a location effect.
Location levels are nested, e.g. city, postal area, postal code. Each level's effect is its mean residual,
shrunk towards the parent level, so a sparse or unseen location falls back to its parent's effect.

Any number of model variants, each with its own training rows, can be fitted in the same two passes over
the data, so cross-fitting needs no more passes than a single fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.joins import null_safe_join
from rentloom.operators.regression import fit_ridge_regressions

NUM_FOLDS = 5
# Shrinkage strength: the parent level's effect is weighted as this many pseudo-observations.
_PRIOR_LISTINGS = 2
# Residuals are clipped to this magnitude so that one outlier (a scam or penthouse) cannot skew a location effect.
_MAX_RESIDUAL = 0.6


def assign_fold(folds: int) -> Column:
    """Assign each row to a fold by hashing its listing id, so the split is deterministic across runs."""
    return F.pmod(F.xxhash64("listing_id"), F.lit(folds)).cast("int")


@dataclass(frozen=True)
class LocationEffectsModel:
    """Log-linear model with nested location effects.

    ``amount`` is the target column and must be positive. ``features`` are SQL expressions that must never be
    null. ``places`` are the location columns, ordered from coarsest to finest.
    """

    amount: str
    features: Sequence[str]
    places: Sequence[str]

    def with_estimates(
        self,
        df: DataFrame,
        is_training: Column,
        output_col: str,
        folds: int = NUM_FOLDS,
    ) -> DataFrame:
        """Add an out-of-fold estimate, rounded to two decimals, with no leakage from the row's own target.

        Training rows are split into folds, and each is scored by the variant trained on the other
        folds. Non-training rows are scored by the variant trained on all folds. With ``folds=0``
        only non-training rows are scored. The estimate is null where no training data is available.
        ``df`` is scanned several times, so it should be materialized.
        """
        fold = assign_fold(folds) if folds else F.lit(-1)
        with_variant = df.withColumn(
            "_variant", F.when(is_training, fold).otherwise(folds)
        )
        other_variants = F.array_remove(
            F.lit(list(range(folds + 1))), F.col("_variant")
        )
        training = with_variant.filter(is_training).withColumn(
            "_variant", F.explode(other_variants)
        )

        coefficients = self._fit_regressions(training)
        linear_predictor = self._regression_value(
            coefficients, variants=range(folds + 1)
        )
        with_effects = self._with_place_effect(
            with_variant, self._place_totals(training, linear_predictor)
        )

        log_estimate = linear_predictor + F.col("_place_effect")
        if 0 < len(coefficients) <= folds:
            log_estimate = F.coalesce(
                log_estimate, self._mean_of_others(df.filter(is_training))
            )
        return with_effects.select(
            *df.columns, _amount_from_log(log_estimate).alias(output_col)
        )

    def fit(self, training: DataFrame) -> DataFrame:
        """Fit on all training rows and return a self-contained parameter table for ``apply``.

        The row with a null ``place`` holds the ``coefficients``. In every other row, ``place`` names a location
        level, that level's column holds the location key, and ``total`` and ``rows`` hold the residual sum and
        row count. Empty training data yields an empty table.
        """
        training = training.withColumn("_variant", F.lit(0))
        coefficients = self._fit_regressions(training)
        totals_by_level = self._place_totals(
            training, self._regression_value(coefficients, variants=range(1))
        )
        coefficients_col = (
            F.lit(coefficients.get(0, [])).cast("array<double>").alias("coefficients")
        )
        model_params = training.sparkSession.range(
            len(coefficients), numPartitions=1
        ).select(coefficients_col)
        for level, totals in totals_by_level.items():
            level_params = totals.selectExpr(
                f"'{level}' AS place", level, "_total AS total", "_rows AS rows"
            )
            model_params = model_params.unionByName(
                level_params, allowMissingColumns=True
            )
        return model_params

    def apply(
        self, model_params: DataFrame, df: DataFrame, output_col: str
    ) -> DataFrame:
        """Score a batch or streaming DataFrame. The estimate is null only if ``model_params`` is empty."""
        coefficients = {
            0: row.coefficients
            for row in model_params.filter("place IS NULL").collect()
        }
        select_exprs = ("0 AS _variant", "total AS _total", "rows AS _rows")
        totals_by_level = {
            level: model_params.filter(F.col("place") == level).selectExpr(
                level, *select_exprs
            )
            for level in self.places
        }
        with_effects = self._with_place_effect(
            df.withColumn("_variant", F.lit(0)), totals_by_level
        )
        log_estimate = self._regression_value(coefficients, variants=range(1)) + F.col(
            "_place_effect"
        )
        return with_effects.select(
            *df.columns, _amount_from_log(log_estimate).alias(output_col)
        )

    def _fit_regressions(self, training: DataFrame) -> dict[int, list[float]]:
        """Return the fitted intercept and coefficients of each variant that has training rows."""
        features = F.array(*(F.expr(f"double({feature})") for feature in self.features))
        fits = fit_ridge_regressions(training, "_variant", features, F.log(self.amount))
        return dict(fits.select("_variant", "coefficients").collect())

    def _regression_value(
        self, coefficients: Mapping[int, Sequence[float]], variants: range
    ) -> Column:
        """Return the linear predictor for each row's ``_variant``, or null if that variant was not fitted."""
        terms = []
        for i, feature in enumerate(["1", *self.features]):
            coefficient_literals = [
                f"{coefficients[v][i]!r}D" if v in coefficients else "NULL"
                for v in variants
            ]
            terms.append(
                f"get(array({', '.join(coefficient_literals)}), _variant) * double({feature})"
            )
        return F.expr(" + ".join(terms))

    def _place_totals(
        self, training: DataFrame, linear_predictor: Column
    ) -> dict[str, DataFrame]:
        """Sum clipped residuals (``_total``) and count rows (``_rows``) by variant and key, for each location level."""
        residual = F.greatest(
            F.least(F.log(self.amount) - linear_predictor, F.lit(_MAX_RESIDUAL)),
            F.lit(-_MAX_RESIDUAL),
        )
        leaf_totals = training.groupBy("_variant", *self.places).agg(
            F.sum(residual).alias("_total"), F.count("*").alias("_rows")
        )
        sums = [F.sum(name).alias(name) for name in ("_total", "_rows")]
        return {
            level: leaf_totals.groupBy("_variant", level).agg(*sums)
            for level in self.places
        }

    def _with_place_effect(
        self, df: DataFrame, totals_by_level: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Add ``_place_effect``, shrinking each location level towards its parent, from coarsest to finest."""
        shrinkage_sql = f"(_total + {_PRIOR_LISTINGS} * _place_effect) / (_rows + {_PRIOR_LISTINGS})"
        result = df.withColumn("_place_effect", F.lit(0.0))
        for level, totals in totals_by_level.items():
            level_effect = F.expr(
                f"if({level} IS NULL OR _rows IS NULL, _place_effect, {shrinkage_sql})"
            )
            result = null_safe_join(result, totals, ["_variant", level], "left")
            result = result.withColumn("_place_effect", level_effect).drop(
                "_total", "_rows"
            )
        return result

    def _mean_of_others(self, training: DataFrame) -> Column:
        """Return the leave-one-out mean of the log target, the fallback when all training rows share one fold."""
        total = training.agg(F.sum(F.log(self.amount))).scalar()
        count = training.agg(F.count("*")).scalar()
        return F.try_divide(total - F.log(self.amount), count - 1)


def _amount_from_log(log_estimate: Column) -> Column:
    """Exponentiate a log estimate and round it to two decimals, with a minimum of 0.01."""
    hundredths = F.rint(F.exp(log_estimate) * 100)
    return F.when(hundredths < 1, 1).otherwise(hundredths) / 100
