"""Shared ML utilities: feature hashing, model persistence and exact ROC AUC."""

import uuid
from collections.abc import Mapping
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import aggregate
from tallyhouse.operators.ordered import with_preceding

SavedModel = TypeVar("SavedModel", bound=Model)

NUM_FEATURES = 2**14


def build_feature_tokens(feature_exprs: Mapping[str, str]) -> Column:
    """Build an array with one ``name=value`` token per named SQL expression. Null is its own category."""
    tokens = (
        f"concat_ws('=', '{name}', string({expr}))"
        for name, expr in feature_exprs.items()
    )
    return F.expr(f"array({', '.join(tokens)})")


def with_hashed_features(df: DataFrame) -> DataFrame:
    """Hash ``traits`` into ``features``. There is no vocabulary, so unseen values need no special handling."""
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES
    ).transform(df)


def save_and_reload(model: SavedModel, model_dir: str) -> tuple[SavedModel, str]:
    """Save a new model version under ``model_dir`` and return the reloaded model and its path."""
    path = f"{model_dir}/{uuid.uuid4().hex}"
    model.save(path)
    return type(model).load(path), path


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with ``row_count`` and ``auc``, the probability that a positive ranks above a negative."""
    counts = aggregate(
        df,
        [score_col],
        hits=f"count_if({label_col})",
        misses=f"count_if(NOT {label_col})",
    )
    return aggregate(
        with_preceding(counts, [], [score_col], misses_below=("sum", "misses")),
        [],
        row_count="coalesce(sum(hits + misses), 0)",
        auc="try_divide(sum(hits * (misses_below + misses / 2)), double(sum(hits)) * sum(misses))",
    )
