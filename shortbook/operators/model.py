"""A model of how likely a disclosed short position is covered soon.

Samples are the record days of every series with an open position and a
priced stock. The label says whether the series discloses a cover within
the next ``horizon`` trading days; samples too close to the end of the
data to know are left out. Features describe the position (size, last
change, age, whether it just opened) and the stock (return and volatility
over the previous ``horizon`` trading days). A logistic regression from
Spark ML is fitted on samples before a cut-off day and scored on the
later, held-out samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortbook.operators.prices import calendar_size

FEATURES = ["position", "change", "opened", "age_days", "ret_before", "vol_before", "has_prices"]


def cover_samples(flags: DataFrame, priced: DataFrame, stocks: DataFrame, calendar: DataFrame,
                  day_map: DataFrame, horizon: int = 20) -> DataFrame:
    """One sample per open record day of a priced series, with features and label.

    ``flags`` are the flagged day means (Holder, ISIN, Date, Position,
    prev_position, Covering, Increase); ``priced`` maps ISIN to Ticker;
    ``stocks`` is the price panel; ``calendar`` numbers trading days and
    ``day_map`` maps every calendar day to the latest trading day_no.
    """
    series = Window.partitionBy("Holder", "ISIN").orderBy("Date")
    later = series.rowsBetween(1, Window.unboundedFollowing)
    ev = flags.select(
        "Holder", "ISIN", "Date", "Position", "prev_position",
        F.first(F.when(F.col("Covering") == 1, F.col("Date")), ignorenulls=True).over(later).alias("_cover"),
        F.min("Date").over(series.rowsBetween(Window.unboundedPreceding, 0)).alias("_start"),
    ).where(F.col("Position") > 0)
    ev = ev.join(priced, "ISIN")
    days = F.broadcast(day_map)
    ev = ev.join(days, "Date").join(
        days.select(F.col("Date").alias("_cover"), F.col("day_no").alias("_cover_no")), "_cover", "left"
    )
    ev = ev.where(F.col("day_no") + horizon <= F.lit(calendar_size(calendar)))
    returns = stocks.join(F.broadcast(calendar), "Date").select("Ticker", "day_no", "Adj_close")
    w = Window.partitionBy("Ticker").orderBy("day_no")
    daily = returns.select(
        "Ticker", "day_no", "Adj_close",
        (F.col("Adj_close") / F.lag("Adj_close", horizon).over(w) - 1).alias("ret_before"),
        (F.col("Adj_close") / F.lag("Adj_close").over(w) - 1).alias("_ret"),
    )
    ret = daily.select(
        "Ticker", "day_no", "ret_before",
        F.stddev_samp("_ret").over(w.rowsBetween(-(horizon - 1), 0)).alias("vol_before"),
    )
    joined = ev.join(ret, ["Ticker", "day_no"], "left")
    label = F.col("_cover_no").isNotNull() & (F.col("_cover_no") - F.col("day_no") <= horizon)
    return joined.select(
        "Holder", "ISIN", "Ticker", "Date",
        label.cast("double").alias("label"),
        F.col("Position").alias("position"),
        F.coalesce(F.col("Position") - F.col("prev_position"), F.lit(0.0)).alias("change"),
        F.col("prev_position").isNull().cast("double").alias("opened"),
        F.datediff("Date", "_start").cast("double").alias("age_days"),
        F.coalesce("ret_before", F.lit(0.0)).alias("ret_before"),
        F.coalesce("vol_before", F.lit(0.0)).alias("vol_before"),
        F.col("ret_before").isNotNull().cast("double").alias("has_prices"),
    )


def fit_and_score(samples: DataFrame, cutoff: dt.date) -> DataFrame:
    """Fit on samples before ``cutoff``; return held-out samples with their cover probability."""
    train = samples.where(F.col("Date") < F.lit(cutoff))
    test = samples.where(F.col("Date") >= F.lit(cutoff))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "Holder", "ISIN", "Ticker", "Date", "label",
        vector_to_array("probability")[1].alias("p_cover"),
        "rawPrediction",
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the held-out predictions."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
