"""Imputation of missing labels with a classifier trained on the labelled rows.

Naive Bayes is used because it trains in a single aggregation pass, its size is fixed by the features,
and it is built from integer counts, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit, struct, when

from listwright.functions.columns import quoted, total
from listwright.functions.ratios import pct
from listwright.operators.shape import count_aggregates, alias_columns
from listwright.sources.workspace import stage

# Categories are hashed into this many features, so garbage values cannot increase the model size.
HASHED_FEATURES = 4096


def with_split(df: DataFrame, label: Column, is_held_out: Column) -> DataFrame:
    """Add the `actual` label and the `split`: 'unknown' for unlabelled rows, otherwise 'test' or 'train'."""
    split = (
        when(col("actual").isNull(), "unknown")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return df.withColumn("actual", label).withColumn("split", split)


def predict_from_flags(
    df: DataFrame, key: str, flags: Sequence[str], fallback: str
) -> DataFrame:
    """Return each row's key, split, actual label and the label `predicted` from the flags that are exactly 'Y'.

    The wide table is scanned once and staged as a sparse list of each row's set flags. If there are
    no 'train' rows, the prediction is `fallback`.
    """
    indices_sql = ", ".join(
        f"if({quoted(flag)} = 'Y', '{index}', NULL)" for index, flag in enumerate(flags)
    )
    flags_df = stage(
        df.select(
            key,
            "split",
            "actual",
            expr(f"split(concat_ws(',', {indices_sql}), ',') AS flags"),
        ),
        "flags",
    )
    encoder = CountVectorizerModel.from_vocabulary(
        [str(index) for index in range(len(flags))], "flags", "features"
    )
    return _predict(
        encoder.transform(flags_df).drop("flags"),
        NaiveBayes(modelType="bernoulli"),
        fallback,
    )


def predict_from_categories(
    df: DataFrame, key: str, categories: Mapping[str, Column], fallback: str
) -> DataFrame:
    """Predict labels like `predict_from_flags`, but from named categorical features. Null values are ignored."""
    string_cols = {
        name: category.cast("string") for name, category in categories.items()
    }
    hasher = FeatureHasher(
        inputCols=list(string_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    features_df = hasher.transform(
        df.select(key, "split", "actual", *alias_columns(string_cols))
    ).drop(*string_cols)
    # Most hashed features never occur, so full Laplace smoothing would penalize rare labels.
    return _predict(
        features_df, NaiveBayes(modelType="multinomial", smoothing=0.1), fallback
    )


def _predict(df: DataFrame, estimator: NaiveBayes, fallback: str) -> DataFrame:
    train_df = df.filter(col("split") == "train")
    labels = sorted(
        row.actual for row in train_df.select("actual").distinct().collect()
    )
    if len(labels) < 2:
        return df.withColumn("predicted", lit(labels[0] if labels else fallback)).drop(
            "features"
        )
    indexed_df = train_df.select(
        "features", (array_position(lit(labels), col("actual")) - 1).alias("label")
    )
    scored_df = (
        estimator.fit(indexed_df)
        .setProbabilityCol("")
        .setRawPredictionCol("")
        .transform(df)
    )
    predicted = get(lit(labels), col("prediction").cast("int"))
    return scored_df.withColumn("predicted", predicted).drop("features", "prediction")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row comparing 'test' accuracy with a baseline that always predicts the majority 'train' class."""
    is_test = col("split") == "test"
    conditions = {
        "train": col("split") == "train",
        "test": is_test,
        "right": is_test & (col("predicted") == col("actual")),
    }
    label_counts = (
        predictions.dropna(subset="actual")
        .groupBy("actual")
        .agg(*count_aggregates(conditions))
    )
    majority_class = F.max(when(col("train") > 0, struct("train", "actual", "test")))
    return label_counts.agg(
        total("train").alias("train_rows"),
        total("test").alias("test_rows"),
        pct(total("right"), total("test")).alias("accuracy_pct"),
        majority_class["actual"].alias("commonest_label"),
        pct(majority_class["test"], total("test")).alias("baseline_pct"),
    )
