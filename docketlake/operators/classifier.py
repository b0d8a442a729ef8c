"""Text classification with logistic regression over hashed token sets."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_set,
    concat,
    count,
    element_at,
    flatten,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
)

from docketlake.functions.hashing import sample_bucket
from docketlake.operators.frames import materialize
from docketlake.session import new_scratch_path

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_PERCENT = 20
FEATURES = 1 << 15
TRAINING_PASSES = 30


def split_by_key(label_col: str, key_col: str) -> Column:
    """Assign each row a split. Labelled rows are split by key, so duplicates of test rows cannot leak into training."""
    return (
        when(col(label_col).isNull(), UNLABELLED)
        .when(sample_bucket(key_col) < TEST_PERCENT, TEST)
        .otherwise(TRAIN)
    )


def words(text: Column | str, prefix: str) -> Column:
    """Split text into lowercase alphabetic tokens, each with a ``prefix`` that identifies its source."""
    return split(
        concat(lit(prefix), regexp_replace(lower(text), r"\P{L}+", f" {prefix}")), " "
    )


def token_set(*token_arrays: Column) -> Column:
    """Return the distinct non-null tokens across the arrays, any of which may be null."""
    return array_distinct(array_compact(flatten(array_compact(array(*token_arrays)))))


def classify(
    df: DataFrame,
    label_col: str,
    *,
    penalty: float,
    num_features: int = FEATURES,
    max_iter: int = TRAINING_PASSES,
) -> DataFrame:
    """Fit ``label_col`` on the ``tokens`` of the train ``split``; add ``predicted`` and ``confidence`` to every row.

    The model is a logistic regression. Tokens are hashed into ``num_features`` buckets, so every token
    contributes while the model size stays fixed. Training runs for at most ``max_iter`` iterations, each over the
    full training set. A higher regularization ``penalty`` requires more rows for a token to gain weight.
    """
    passthrough_cols = df.drop("tokens").columns
    train_df = materialize(
        df.filter(col("split") == TRAIN).select(col(label_col).alias("label"), "tokens")
    )
    train_count, labels = train_df.agg(
        count("*"), sort_array(collect_set("label"))
    ).first()
    if not labels:
        return df.selectExpr(
            *passthrough_cols, "string(null) AS predicted", "double(null) AS confidence"
        )
    if len(labels) == 1:
        return df.select(
            *passthrough_cols,
            lit(labels[0]).alias("predicted"),
            lit(1.0).alias("confidence"),
        )

    indexed_df = train_df.withColumn(
        "label", array_position(lit(labels), col("label")) - 1
    )
    model = _fit(indexed_df, penalty / train_count, num_features, max_iter)
    # Floating-point sums across partitions vary slightly between runs; rounding to four decimals hides this.
    probabilities = transform(
        vector_to_array(col("probability")), lambda p: F.round(p, 4)
    )
    max_probability = array_max("chances")
    predicted = element_at(
        lit(labels), array_position("chances", max_probability).cast("int")
    )
    scored_df = model.transform(df).select(
        *passthrough_cols, probabilities.alias("chances")
    )
    return scored_df.select(
        *passthrough_cols,
        predicted.alias("predicted"),
        max_probability.alias("confidence"),
    )


def _fit(
    train_df: DataFrame, reg_param: float, num_features: int, max_iter: int
) -> PipelineModel:
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="tokens", outputCol="features"
    )
    lr_model = LogisticRegression(
        family="multinomial",
        regParam=reg_param,
        standardization=False,
        maxIter=max_iter,
    ).fit(hashing_tf.transform(train_df))
    if lr_model.numClasses == 2:
        # A binary training summary references the session, which is not serializable. Save and reload to drop it.
        path = new_scratch_path(train_df.sparkSession, "model")
        lr_model.save(path)
        lr_model = LogisticRegressionModel.load(path)
    return PipelineModel([hashing_tf, lr_model])
