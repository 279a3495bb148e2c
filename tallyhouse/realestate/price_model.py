"""Estimate a fair asking price for each listing with a regression model trained on earlier listings."""

import logging
import math
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import start_of_day
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.learning import (
    save_and_reload,
    build_feature_tokens,
    with_hashed_features,
)
from tallyhouse.realestate.jobs import stored_snapshots
from tallyhouse.realestate.listing_fact import build_location_exprs
from tallyhouse.realestate.market import filter_priced_snapshots
from tallyhouse.session import cached
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake

log = logging.getLogger(__name__)

# A price per square foot that differs from the median by more than this factor is treated as a data entry error.
OUTLIER_FACTOR = 10
# Ridge penalty: shrinks each coefficient toward zero with the weight of this many listings.
PRIOR_LISTINGS = 3.0

# Property attribute columns other than size, and the expressions that derive the model's features.
ATTRIBUTE_COLUMNS = (
    "type_identifier",
    "bedroom_value",
    "bathroom_value",
    "completion_status",
    "location_tree_path",
)
FEATURE_EXPRS = {
    "portal": "portal",
    "type": "type_identifier",
    "bedrooms": "bedroom_value",
    "bathrooms": "bathroom_value",
    "size_band": "floor(2 * log2(size))",
    "completion": "completion_status",
    **{
        level: f"lower(trim({expr}))"
        for level, expr in build_location_exprs("location_tree_path").items()
    },
}


def estimate_prices(
    lake: Lake, warehouse: Warehouse, *, holdout_from: date
) -> list[Table]:
    """Train on listings first seen before ``holdout_from``, save the model and score all listings.

    Returns the estimates and model quality tables. Each run appends a quality row with the median
    relative error on the holdout set, for both the model and a median unit price baseline.
    """
    estimates_table = warehouse.table("listing_price_estimates")
    quality_table = warehouse.table("listing_price_model_quality")
    with cached(
        get_first_snapshots(stored_snapshots(lake, warehouse), holdout_from)
    ) as listings_df:
        model, median_unit_price = fit_unit_price_model(
            listings_df.where("NOT is_holdout")
        )
        model, model_path = save_and_reload(
            model, warehouse.path("models", "listing_price")
        )
        predictions_df = model.transform(with_hashed_features(listings_df)).selectExpr(
            "portal",
            "listing_nk",
            "is_holdout",
            "price",
            "size",
            "size * exp(round(prediction, 4)) AS predicted_price",
        )
        estimates_table.replace(predictions_df)
    metrics_df = aggregate(
        estimates_table.read().where("is_holdout"),
        [],
        row_count="count(*)",
        model_error="percentile_approx(abs(predicted_price / price - 1), 0.5)",
        baseline_error=f"percentile_approx(abs(size * {median_unit_price}D / price - 1), 0.5)",
    )
    quality_table.append(metrics_df.withColumn("model_path", lit(model_path)))
    return [estimates_table, quality_table]


def get_first_snapshots(snapshots_df: DataFrame, holdout_from: date) -> DataFrame:
    """Return each listing's first snapshot with a valid ID, price and size; break ties by lowest price, then size."""
    valid_df = filter_priced_snapshots(snapshots_df).where(
        "listing_nk IS NOT NULL AND size > 0"
    )
    earliest_expr = (
        f"min(struct(inserted_at, price, size, {', '.join(ATTRIBUTE_COLUMNS)}))"
    )
    earliest_df = aggregate(
        valid_df, ["listing_nk", "portal"], first=earliest_expr
    ).select("portal", "listing_nk", "first.*")
    model_columns = {
        "is_holdout": col("inserted_at") >= start_of_day(holdout_from),
        "traits": build_feature_tokens(FEATURE_EXPRS),
    }
    return earliest_df.withColumns(model_columns).drop(
        "inserted_at", *ATTRIBUTE_COLUMNS
    )


def fit_unit_price_model(listings_df: DataFrame) -> tuple[LinearRegressionModel, float]:
    """Fit a ridge regression on log price per square foot, and return the model and the median unit price.

    Listings with identical features are pre-aggregated, so the solver scans one weighted row per combination.
    """
    row_count, median_unit_price = listings_df.selectExpr(
        "count(*)", "percentile_approx(price / size, 0.5)"
    ).first()
    if not row_count:
        log.warning(
            "There are no listings to learn from, so every estimate is just the listing's size."
        )
        placeholder_df = listings_df.sparkSession.range(1).selectExpr(
            "array('') AS traits", "1D AS price", "1D AS size"
        )
        return fit_unit_price_model(placeholder_df)
    inliers_df = listings_df.selectExpr("traits", "ln(price / size) AS log_rate").where(
        F.abs(col("log_rate") - math.log(median_unit_price)) <= math.log(OUTLIER_FACTOR)
    )
    # Average as decimal so the result does not depend on row order.
    mean_expr = "double(avg(CAST(log_rate AS decimal(12, 8))))"
    training_df = aggregate(inliers_df, ["traits"], label=mean_expr, weight="count(*)")
    estimator = LinearRegression(
        weightCol="weight",
        regParam=PRIOR_LISTINGS / row_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    return (
        estimator.fit(with_hashed_features(training_df.sortWithinPartitions("traits"))),
        median_unit_price,
    )
