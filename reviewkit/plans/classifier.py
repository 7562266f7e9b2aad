"""Learning whether a review is liked from its words.

A Spark ML pipeline -- tokens of summary and text (lower-cased), hashed term
frequencies with IDF weights, logistic regression -- is trained on labelled
records (score 1 to 5, non-empty text; liked means score 4 or more) except
the held-out ones, whose ``review_id`` ends in 0.  The fitted pipeline is
saved for reuse, and the held-out area under the ROC curve and accuracy are
written next to it.  Every record with text is then scored.

Training and scoring run on the executors: hashing needs no vocabulary pass
and the optimizer aggregates gradients across partitions.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.functions.text import WORD_PATTERN
from reviewkit.operators.dedup import distinct_reviews
from reviewkit.schema import LIKED_MIN_SCORE
from reviewkit.sources.tables import read_reviews
from reviewkit.workspace import job_dir

HOLDOUT_DIGIT = 0
NUM_FEATURES = 1 << 18


def liked_pipeline() -> Pipeline:
    """Tokens -> hashed term frequencies -> IDF -> logistic regression."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="doc", outputCol="tokens", pattern=WORD_PATTERN, gaps=False),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.02),
        ]
    )


def documents(reviews: DataFrame) -> DataFrame:
    """One row per review record with text: id, document (summary and text), label, held-out flag."""
    records = distinct_reviews(reviews.filter(F.col("text").isNotNull()), "score", "summary", "text")
    return records.select(
        "review_id",
        F.concat_ws(" ", F.coalesce(F.col("summary"), F.lit("")), F.col("text")).alias("doc"),
        (F.col("score") >= LIKED_MIN_SCORE).cast("double").alias("label"),
        (F.col("score").between(1, 5) & (F.col("text") != "")).alias("labelled"),
        (F.pmod(F.col("review_id"), F.lit(10)) == HOLDOUT_DIGIT).alias("held_out"),
    )


def train_and_score(docs: DataFrame, model_dir: str) -> tuple[DataFrame, dict]:
    """Fit on labelled, not held-out documents; save the model; score every document."""
    train = docs.filter(F.col("labelled") & ~F.col("held_out"))
    model = liked_pipeline().fit(train)
    model.write().overwrite().save(f"{model_dir}/model")
    scored = PipelineModel.load(f"{model_dir}/model").transform(docs)
    scored = scored.withColumn("p_liked", vector_to_array("probability")[1])
    test = scored.filter(F.col("labelled") & F.col("held_out"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_liked", labelCol="label").evaluate(test)
    acc_row = test.agg(
        F.avg(((F.col("p_liked") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("liked_share"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    metrics = {
        "held_out_auc": auc,
        "held_out_accuracy": acc_row["accuracy"],
        "held_out_majority_share": max(acc_row["liked_share"], 1 - acc_row["liked_share"]),
        "held_out_records": acc_row["n"],
    }
    spark = docs.sparkSession
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{model_dir}/metrics")
    return scored.select("review_id", F.col("p_liked").cast("double").alias("p_liked")), metrics


def liked_review_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each review with text is liked, from a model trained on its words."""
    out = job_dir(spark, "liked_review_classifier", tables_dir)
    scored, _ = train_and_score(documents(read_reviews(spark, tables_dir)), out)
    return scored
