"""Fit a binary classifier and score rows with it."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit


def with_probability(
    df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    featurizer: Transformer,
    classifier: ProbabilisticClassifier,
) -> DataFrame:
    """Fit on the 0/1 ``label`` of ``train_df`` and add the positive-class probability to ``df`` as ``output_col``.

    If the training data does not contain both classes, no model is fitted and all rows get the smoothed base rate.
    """
    total_count, positive_count = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn(output_col, lit((positive_count + 1) / (total_count + 2)))
    model = classifier.fit(featurizer.transform(train_df))
    scored = model.transform(featurizer.transform(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
