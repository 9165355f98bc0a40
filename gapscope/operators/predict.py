"""Predict a strategic category for records whose industry code is unusable.

Records with a usable code (six ASCII digits after stripping) carry a category
from the classification rules; their trading names and industry descriptions
train a multinomial naive Bayes model over hashed word counts (Spark ML, one
distributed aggregation pass).  The model then assigns a category, with its
probability, to records whose code is missing or malformed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from gapscope.functions.text import strip
from gapscope.operators.lookups import Classifier

USABLE_CODE = r"^[0-9]{6}$"
HASH_FEATURES = 1 << 18


def labelled_records(feed: DataFrame, classifier: Classifier) -> DataFrame:
    """Distinct records with their text, cleaned code and rule category."""
    records = feed.dropDuplicates(["record_id"]).select(
        "record_id",
        "license_number",
        strip("naics_code").alias("naics_code"),
        F.lower(F.concat_ws(" ", F.coalesce("trade_name", F.lit("")), F.coalesce("naics_description", F.lit("")))).alias(
            "text"
        ),
    )
    records = classifier.classify(records, "naics_code")
    usable = F.coalesce(F.col("naics_code").rlike(USABLE_CODE), F.lit(False))
    return records.withColumn("usable_code", usable)


def category_model(training: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit text -> category on records with usable codes."""
    stages = [
        StringIndexer(inputCol="strategic_category", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES),
        NaiveBayes(smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(training)


def predict_categories(model: PipelineModel, records: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(records)
    named = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels).transform(scored)
    return named.withColumn("confidence", F.array_max(vector_to_array("probability")))


def predict_missing_categories(feed: DataFrame, classifier: Classifier) -> DataFrame:
    """Predicted categories for records whose code is missing or unusable."""
    records = labelled_records(feed, classifier)
    usable, unusable = records.where("usable_code"), records.where("NOT usable_code")
    if usable.isEmpty():  # nothing to learn from
        unknown = unusable.selectExpr("*", "CAST(NULL AS STRING) AS predicted_category", "CAST(NULL AS DOUBLE) AS confidence")
        return unknown.select("record_id", "license_number", "naics_code", "text", "predicted_category", "confidence")
    model = category_model(usable)
    return predict_categories(model, unusable).select(
        "record_id", "license_number", "naics_code", "text", "predicted_category", "confidence"
    )
