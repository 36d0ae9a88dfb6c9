"""A linear return model over factor values, trained and scored out of sample.

Training uses Spark ML (distributed normal-equation / L-BFGS solver); the
split is by date, so every test date lies after every training date and the
model never sees the future it is scored on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.functions import series
from factorlab.operators.factors import factor_frame, label_name
from factorlab.operators.scoring import daily_ic

RESULT_SCHEMA = ("model string, features array<string>, coefficients array<double>, intercept double, "
                 "train_rows bigint, test_rows bigint, train_end date, test_days bigint, "
                 "oos_ic_mean double, oos_ic_ir double")


def return_model_train(panel: DataFrame, factors: dict[str, Column] | None = None, train_fraction: float = 0.7,
                       reg_param: float = 0.0, min_pairs: int = 3) -> DataFrame:
    """Fit next-bar return on factor values before a date cutoff; report the IC after it.

    Rows need every factor and the label.  The cutoff is the ``train_fraction``
    quantile of those rows' dates (an approximate quantile, one pass).  The
    result is one row: coefficients, row counts and the out-of-sample daily IC
    of the predictions (mean and ratio of mean to deviation).
    """
    spark = panel.sparkSession
    factors = factors or series.default_factors()
    names = list(factors)
    label = label_name(1)
    wide = factor_frame(panel, factors, horizons=(1,))
    # A label belongs to the day that reveals it: the next bar's.
    following = F.lead("datetime").over(Window.partitionBy("instrument").orderBy("datetime"))
    wide = wide.withColumn("label_day", F.datediff(following, F.lit("1970-01-01")))
    complete = wide.dropna(subset=[*names, label]).withColumn("day", F.datediff("datetime", F.lit("1970-01-01")))
    complete.persist()
    try:
        cut = complete.agg(F.percentile_approx("day", train_fraction, 10000).alias("d")).first()["d"]
        if cut is None:
            return spark.createDataFrame([], RESULT_SCHEMA)
        assembler = VectorAssembler(inputCols=names, outputCol="features")
        train = assembler.transform(complete.where(F.col("label_day") <= cut))
        test = assembler.transform(complete.where(F.col("day") > cut))
        model = LinearRegression(featuresCol="features", labelCol=label, regParam=reg_param).fit(train)
        pred = model.transform(test).select("datetime", F.col("prediction").alias("value"),
                                            F.col(label).alias("label"))
        ic = daily_ic(pred, keys=("datetime",), min_pairs=min_pairs)
        stats = ic.agg(F.count("ic").alias("days"), F.avg("ic").alias("m"), F.stddev_samp("ic").alias("s")).first()
        counts = complete.agg(F.count_if(F.col("label_day") <= cut).alias("tr"), F.count_if(F.col("day") > cut).alias("te")).first()
        coef = [float(x) for x in model.coefficients.toArray()]
        ir = (stats["m"] / stats["s"]) if stats["m"] is not None and stats["s"] else None
        row = ("linear", names, coef, float(model.intercept), int(counts["tr"]), int(counts["te"]),
               _dt.date(1970, 1, 1) + _dt.timedelta(days=int(cut)), int(stats["days"]), stats["m"], ir)
        return spark.createDataFrame([row], RESULT_SCHEMA)
    finally:
        complete.unpersist()
