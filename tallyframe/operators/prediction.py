"""How likely flights are to arrive late, judged by what is known before departure."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import fields as fl
from tallyframe.operators.flights import data_lines

# Fields of the day of the week, the scheduled departure and the carrier.
WEEKDAY, SCHEDULED, CARRIER = 3, 5, 8

# An arrival this many minutes after the schedule is late.
LATE_MINUTES = 15

FEATURES = ["weekday", "hour", "carrier", "origin", "dest"]


def flights_before_departure(lines: DataFrame) -> DataFrame:
    """``file_name, line_offset, month, late`` and the ``FEATURES`` of each line
    with a full record. ``late`` is NULL where the arrival delay is no whole
    number. Copies of a line count once; their text is not shuffled."""
    f = F.col("fields")
    rows = data_lines(lines).where(F.size(f) >= fl.RECORD_FIELDS).select(
        "file_name",
        "line_offset",
        fl.strict_int(fl.field(f, fl.MONTH)).alias("month"),
        (fl.strict_int(fl.field(f, fl.ARR_DELAY)) >= LATE_MINUTES).alias("late"),
        fl.field(f, WEEKDAY).alias("weekday"),
        F.floor(fl.strict_int(fl.field(f, SCHEDULED)) / 100).cast("string").alias("hour"),
        fl.field(f, CARRIER).alias("carrier"),
        fl.field(f, fl.ORIGIN).alias("origin"),
        fl.field(f, fl.DEST).alias("dest"),
    )
    return rows.dropDuplicates(["file_name", "line_offset"])


def fit_lateness(flights: DataFrame, prior: float = 20.0) -> PipelineModel:
    """A logistic regression on the ``FEATURES`` of the ``flights`` whose ``late``
    is known.

    The penalty on each value's weight is worth ``prior`` / 2 times its square in
    total log loss, however many flights there are, so a rare airport stays near
    the average and a frequent one is judged by its own flights. Two flights
    without features, one late and one not, are added: the model exists even
    where no flight is known or all end alike."""
    known = flights.where(F.col("late").isNotNull()).select(*FEATURES, F.col("late").cast("double").alias("label"))
    both = flights.sparkSession.createDataFrame([(0.0,), (1.0,)], "label double")
    known = known.unionByName(both, allowMissingColumns=True).persist()
    hashed = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1 << 14)
    learner = LogisticRegression(regParam=prior / known.count(), standardization=False)
    model = Pipeline(stages=[hashed, learner]).fit(known)
    known.unpersist()
    return model


def lateness(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """``file_name, line_offset, late, p_late`` for each of ``flights``."""
    p_late = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(flights).select("file_name", "line_offset", "late", p_late.alias("p_late"))
