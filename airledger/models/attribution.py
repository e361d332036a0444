"""Attribute arrival delay to carrier, origin, destination and month."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, concat_ws, lit, trunc

from airledger.columns import CODE_COLUMNS
from airledger.functions.dates import month_label
from airledger.functions.punctuality import row_count
from airledger.operators.cleaning import drop_nulls
from airledger.sources.scratch import snapshot

FACTORS = ("carrier", "origin", "dest", "month")


def estimate_delay_effects(flights: DataFrame, l2_penalty: float = 100) -> DataFrame:
    """Estimate the minutes that each factor value adds to the mean delay, controlling for the other factors.

    Fits a ridge regression, where ``l2_penalty`` weights the squared effects against the squared errors.
    Flights with the same four factor values are aggregated into one weighted row, which preserves the
    optimum and makes the cost of fitting independent of flight volume. The penalty is applied as one
    zero-label pseudo-observation per effect, because Spark would rescale its own by the data's standard deviation.
    """
    cells = snapshot(
        drop_nulls(flights, "flight_date", *CODE_COLUMNS, "arr_delay")
        .groupBy(
            col("op_carrier").alias("carrier"),
            "origin",
            "dest",
            trunc("flight_date", "month").alias("month"),
        )
        .agg(row_count().alias("flights"), F.sum("arr_delay").alias("minutes"))
        .withColumn("month", month_label("month"))
    )
    levels = snapshot(
        cells.unpivot("flights", FACTORS, "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(F.sum("flights").alias("flights"))
    )
    level_count = levels.count()
    if level_count == 0:
        return levels.withColumn("effect_minutes", lit(0.0))

    mean_delay = cells.agg(F.sum("minutes") / F.sum("flights")).first()[0]
    observations = cells.select(
        array(*(concat(lit(f"{factor}="), factor) for factor in FACTORS)).alias(
            "terms"
        ),
        (col("minutes") / col("flights") - mean_delay).alias("label"),
        col("flights").alias("weight"),
    )
    level_terms = levels.withColumn(
        "terms", array(concat_ws("=", "factor", "factor_value"))
    )
    regression = LinearRegression(
        weightCol="weight",
        predictionCol="effect_minutes",
        fitIntercept=False,
        maxIter=5000,
        tol=1e-15,
    )
    one_hot = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=level_count
    )
    penalty_rows = level_terms.select(
        "terms", lit(0.0).alias("label"), lit(l2_penalty).alias("weight")
    )
    model = Pipeline(stages=[one_hot, regression]).fit(
        observations.unionByName(penalty_rows)
    )
    return model.transform(level_terms).select(*levels.columns, "effect_minutes")
