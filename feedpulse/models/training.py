"""Training utilities shared by the supervised models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, log1p, when

_HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the holdout set, whose labels are reserved for evaluation.

    Held-out rows are still scored.
    """
    return col(id_column) % _HOLDOUT_MODULUS == 0


def log_count(value: Column | str) -> Column:
    """Return ``ln(1 + n)`` to compress long tails. Negative counts are invalid and clamped to 0."""
    value = col(value) if isinstance(value, str) else value
    return log1p(when(value < 0, 0).otherwise(value))


def impute_means(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fill missing features with the column mean, which gives a linear model no signal."""
    means = df.agg(*(avg(name).alias(name) for name in feature_cols)).first()
    return df.fillna({name: means[name] or 0.0 for name in feature_cols})


def with_probability(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, output_col: str
) -> DataFrame:
    """Add a boolean label's probability, from logistic regression fit on rows not ``held_out``."""
    examples = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(
        impute_means(df, feature_cols).withColumn(
            "label", col(label_col).cast("double")
        )
    )
    training = examples.where(~col("held_out"))
    positive_rate = training.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return df.withColumn(
            output_col, lit(0.5 if positive_rate is None else positive_rate)
        )
    model = LogisticRegression(regParam=0.003, tol=1e-4).fit(training)
    scored = model.transform(examples)
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
