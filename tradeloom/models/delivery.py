"""Delivery time prediction from features available at order creation."""

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    dayname,
    expm1,
    greatest,
    lit,
    log1p,
    lower,
)

from tradeloom.functions.text import clean_text
from tradeloom.functions.times import days_between
from tradeloom.workspace import materialize, new_scratch_folder

_MAX_VOCABULARY_SIZE = 2**31 - 1
# Ridge penalty expressed as an order count: categories with this few orders are strongly shrunk towards zero.
_PRIOR_ORDERS = 1.0


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Log-linear model of delivery time with multiplicative effects for distributor, province and weekday."""

    index: CountVectorizerModel | None = None
    regression: LinearRegressionModel | None = None

    @classmethod
    def fit(cls, deliveries: DataFrame) -> "DeliveryTimeModel":
        """Train on rows from ``completed_deliveries``.

        Orders with identical features are pre-aggregated. The group means, weighted by order count, give the same fit
        as the individual orders, so the input is scanned once regardless of the number of solver iterations.
        """
        grouped = _with_categorical_features(deliveries).groupBy("factors")
        group_means = grouped.agg(
            avg(log1p("actual_days")).alias("label"), count("*").alias("orders")
        )
        with new_scratch_folder(deliveries.sparkSession) as scratch:
            training_df = materialize(group_means, scratch)
            (order_count,) = training_df.agg(F.sum("orders")).first()
            if not order_count:
                return cls()
            penalty = _PRIOR_ORDERS / order_count
            ridge = LinearRegression(
                weightCol="orders", regParam=penalty, standardization=False, tol=1e-4
            )
            vectorizer = CountVectorizer(
                vocabSize=_MAX_VOCABULARY_SIZE, inputCol="factors", outputCol="features"
            ).fit(training_df)
            return cls(vectorizer, ridge.fit(vectorizer.transform(training_df)))

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_days``. Null and unseen categories are ignored; a model trained on no orders predicts 0."""
        if self.regression is None:
            return orders.withColumn("predicted_days", lit(0.0))
        predicted = self.regression.transform(
            self.index.transform(_with_categorical_features(orders))
        )
        return predicted.select(
            *orders.columns,
            greatest(expm1("prediction"), lit(0.0)).alias("predicted_days"),
        )


def completed_deliveries(orders: DataFrame) -> DataFrame:
    """Return orders delivered at or after their creation time, with the delivery time as ``actual_days``."""
    delivered = orders.where("created_at <= delivered_at")
    return delivered.withColumn(
        "actual_days", days_between(col("created_at"), col("delivered_at"))
    )


def _with_categorical_features(orders: DataFrame) -> DataFrame:
    province = lower(clean_text(col("billing_address.province")))
    features = {
        "distributor": col("distributor_id"),
        "province": province,
        "weekday": dayname("created_at"),
    }
    tokens = (concat(lit(f"{name}="), value) for name, value in features.items())
    return orders.withColumn("factors", array_compact(array(*tokens)))
