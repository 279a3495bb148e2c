"""Predict lead conversion probability with a model trained on historical leads."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.crm.records import get_current_records
from tallyhouse.functions.dates import start_of_day
from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.learning import (
    area_under_roc,
    save_and_reload,
    build_feature_tokens,
    with_hashed_features,
)
from tallyhouse.session import cached
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake

# Features available at lead creation. Status and later updates would cause target leakage.
INTAKE_FIELDS = ("LeadSource", "Lead_Channel__c", "Project__c", "Country_Code__c")
# The L2 (ridge) penalty, expressed as the precision of a normal prior on each coefficient.
PRIOR_PRECISION = 2.0


def score_leads(lake: Lake, warehouse: Warehouse, *, holdout_from: date) -> list[Table]:
    """Train on leads created before ``holdout_from``, save the model and score all leads.

    Also append a row with the holdout ROC AUC to the model quality table.
    """
    scores_table = warehouse.table("lead_scores")
    quality_table = warehouse.table("lead_model_quality")
    with cached(build_labelled_leads(lake.table("crm_records"), holdout_from)) as leads:
        model = fit_conversion_model(leads.where("NOT is_holdout"))
        model, model_path = save_and_reload(
            model, warehouse.path("models", "lead_conversion")
        )
        score = F.round(vector_to_array(col("probability"))[1], 6).alias("score")
        scores_table.replace(
            model.transform(with_hashed_features(leads)).select(
                "lead_id", "is_holdout", "converted", score
            )
        )
    holdout_auc = area_under_roc(
        scores_table.read().where("is_holdout"), "score", "converted"
    )
    quality_table.append(holdout_auc.withColumn("model_path", lit(model_path)))
    return [scores_table, quality_table]


def build_labelled_leads(versions: DataFrame, holdout_from: date) -> DataFrame:
    feature_fields = {name: (name, "string") for name in INTAKE_FIELDS}
    return get_current_records(
        versions, "Lead", converted=("IsConverted", "boolean"), **feature_fields
    ).select(
        col("record_id").alias("lead_id"),
        (col("created_date") >= start_of_day(holdout_from)).alias("is_holdout"),
        col("converted").eqNullSafe(True).alias("converted"),
        build_feature_tokens({name: name for name in INTAKE_FIELDS}).alias("traits"),
    )


def fit_conversion_model(leads: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on distinct feature and label combinations, weighted by lead count.

    Each class gets one pseudo-count (Laplace smoothing), which keeps scores away from 0 and 1
    when the training set is very small.
    """
    prior = leads.sparkSession.range(2, numPartitions=1).selectExpr(
        "array() AS traits", "double(id) AS label"
    )
    labelled = leads.selectExpr("traits", "double(converted) AS label").union(prior)
    weighted_examples = aggregate(labelled, ["traits", "label"], weight="count(*)")
    reg_param = PRIOR_PRECISION / labelled.count()
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=1e-5
    )
    return estimator.fit(
        with_hashed_features(weighted_examples.sortWithinPartitions("traits", "label"))
    )
