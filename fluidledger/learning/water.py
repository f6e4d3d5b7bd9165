"""Water volume prediction from job design, for imputing missing values and detecting outliers.

Volume scales with the number of stages and the treatment type, so the model is log-linear.
Volumes, weights and concentrations are not used as features.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    exp,
    least,
    lit,
    log,
    lower,
    signum,
    sqrt,
    when,
    year,
)

from fluidledger.learning.flags import with_multi_hot_flags
from fluidledger.learning.holdout import (
    Predictions,
    held_out_mean,
    evaluate_predictions,
    assign_split,
)
from fluidledger.preparation.amounts import job_water
from fluidledger.schema import DEPTH, JOB_KEYS, PURPOSE
from fluidledger.sources.scratch import materialize_measured

_RIDGE_PENALTY = 0.01
# Clip log predictions to this magnitude so that exp() does not overflow or underflow a double.
_MAX_LOG_VOLUME = 700.0


def predict_water(clean_df: DataFrame) -> Predictions:
    """Return every job with its reported `water_m3` and a positive `predicted_m3`."""
    designs_df = clean_df.groupBy(*JOB_KEYS).agg(
        F.min("row_no").alias("first_row_no"),
        job_water().alias("water_m3"),
        log(F.max("number_of_stages")).alias("stages"),
        log(F.max(DEPTH)).alias("depth"),
        collect_set(lower(PURPOSE)).alias("purposes"),
    )
    target = when(col("split") == "train", log("water_m3"))
    jobs_df, target_stats = materialize_measured(
        designs_df.withColumn("split", assign_split("water_m3")).withColumn(
            "target", target
        ),
        least=F.min("target"),
        mean=avg("target"),
        most=F.max("target"),
    )
    if target_stats["least"] == target_stats["most"]:
        scored_df = jobs_df.withColumn(
            "prediction", lit(target_stats["most"]).cast("double")
        )
    else:
        scored_df = _fit_and_predict(jobs_df)
    clipped_log = signum("prediction") * least(
        F.abs("prediction"), lit(_MAX_LOG_VOLUME)
    )
    predictions_df = scored_df.select(
        "first_row_no",
        *JOB_KEYS,
        "split",
        "water_m3",
        exp(clipped_log).alias("predicted_m3"),
    )
    return evaluate_predictions(
        "water model",
        predictions_df,
        log_rmse=_log_rmse(log("predicted_m3")),
        log_rmse_of_mean=_log_rmse(lit(target_stats["mean"])),
    )


def find_volume_outliers(predictions_df: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return jobs whose ratio of reported to predicted volume is outside [1 / factor, factor].

    A misplaced decimal point, or litres reported as cubic metres, causes at least a 10x error.
    """
    ratios_df = predictions_df.withColumn(
        "ratio", col("water_m3") / col("predicted_m3")
    )
    return ratios_df.filter(~col("ratio").between(1 / factor, factor)).drop("split")


def _fit_and_predict(jobs_df: DataFrame) -> DataFrame:
    """Fit on the training jobs and add `prediction`, using missing indicators for null inputs."""
    inputs = {
        "stages": col("stages"),
        "depth": col("depth"),
        "year": year("start_date") - 2000,
    }
    numeric_cols = {
        f"{name}_or_zero": coalesce(value, lit(0.0)) for name, value in inputs.items()
    }
    numeric_cols |= {
        f"{name}_missing": value.isNull().cast("double")
        for name, value in inputs.items()
    }
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "flags"], outputCol="features"
    )
    features_df = assembler.transform(
        with_multi_hot_flags(jobs_df, "purposes", "flags").withColumns(numeric_cols)
    )
    regression = LinearRegression(
        labelCol="target", regParam=_RIDGE_PENALTY, solver="normal"
    )
    return regression.fit(features_df.filter("split = 'train'")).transform(features_df)


def _log_rmse(log_prediction: Column) -> Column:
    return sqrt(held_out_mean((log_prediction - log("water_m3")) ** 2))
