"""Predict from a listing's first observation whether it will leave the market within four weeks."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.models import features
from rentloom.models.valuation import UNIT_COLUMNS, build_regional_rent_model
from rentloom.operators.scratch import materialize

QUICK_EXIT_DAYS = 28

EXIT_FEATURES = (
    f"coalesce({features.clip('ln(rent / fair_rent)', -0.3, 0.3)}, 0)",
    f"coalesce(log1p({features.clip('images_count', 0, 100)}), 0)",
    f"coalesce({features.clip('images_count', 0, 40)}, 0)",
    "images_count IS NULL",
    "verified <=> true",
    "coalesce(highlight_status != 'none', false)",
    # A rent range indicates a multi-unit listing, which stays active until its last unit is rented.
    "coalesce(rent_min < rent_max, false)",
    *features.ROOM_FEATURES,
)


def predict_quick_exits(daily: DataFrame, cutoff: date) -> DataFrame:
    """Return the quick-exit label and predicted probability for listings first seen on or after ``cutoff``.

    A logistic regression is trained on the earlier listings. Features come from each listing's first observation
    only, and include its rent relative to a fair rent estimated by a model trained on the same earlier listings.
    """
    is_training = F.col("first_seen") < F.lit(cutoff)
    with_fair_rent = build_regional_rent_model("first_seen").with_estimates(
        _label_first_observations(daily), is_training, "fair_rent"
    )
    feature_vector = array_to_vector(
        F.array(*(F.expr(f"double({feature})") for feature in EXIT_FEATURES))
    )
    dataset = materialize(with_fair_rent, "model-rows").withColumn(
        "features", feature_vector
    )

    training = dataset.filter(is_training).withColumn(
        "label", F.col("left_quickly").cast("double")
    )
    holdout = dataset.filter(~is_training)
    training_count, positive_count = training.agg(
        F.count("*"), F.count_if("left_quickly")
    ).first()
    if 0 < positive_count < training_count:
        # Iteratively reweighted least squares needs a few passes over the data, whereas gradient methods need dozens.
        glm = GeneralizedLinearRegression(
            family="binomial",
            regParam=0.005,
            tol=1e-3,
            predictionCol="exit_probability",
        )
        holdout = glm.fit(training).transform(holdout)
    else:
        holdout = holdout.withColumn(
            "exit_probability", F.lit((positive_count + 1) / (training_count + 2))
        )
    return holdout.select(
        "listing_id", "first_seen", "left_quickly", "exit_probability"
    )


def _label_first_observations(daily: DataFrame) -> DataFrame:
    """Label each listing's first observation with its outcome, excluding censored listings.

    Listings in the first load are left-censored, as they may be much older. The newest listings are
    right-censored, as an apparent exit may just be a few missed loads.
    """
    listing_window = Window.partitionBy("listing_id")
    with_seen_dates = daily.withColumns(
        {
            "first_seen": F.min("full_date").over(listing_window),
            "last_seen": F.max("full_date").over(listing_window),
        }
    )
    labelled = with_seen_dates.filter("full_date = first_seen").selectExpr(
        *(
            "listing_id",
            "first_seen",
            "last_seen",
            "postal_fsa",
            "postal_code",
            *UNIT_COLUMNS,
        ),
        *(
            "rent",
            "rent_min",
            "rent_max",
            "images_count",
            "verified",
            "highlight_status",
        ),
        f"{features.REGION_EXPR} AS region",
        f"datediff(last_seen, first_seen) < {QUICK_EXIT_DAYS} AS left_quickly",
    )
    labelled = materialize(labelled, "first-days")
    start_date, end_date = (
        F.lit(day).cast("date")
        for day in labelled.agg(F.min("first_seen"), F.max("last_seen")).first()
    )
    return labelled.filter(
        (F.col("first_seen") > start_date)
        & (F.datediff(end_date, "first_seen") >= 2 * QUICK_EXIT_DAYS)
    )
