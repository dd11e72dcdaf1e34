"""Post sentiment: a text classifier trained on the labelled posts and applied to all posts.

Features are hashed word presences (binary) of the post body, links removed, and its
hashtags; the classifier is a multinomial logistic regression. Hashing needs no vocabulary
pass, and every stage is a distributed Spark ML stage, so training and scoring
scale with the cluster. Labelled posts whose tweet_id is a multiple of ``holdout_modulus``
are held out of training and used to report accuracy.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakstats.functions import normalized_tags
from peakstats.plans.tweets import distinct_posts, with_post_time
from peakstats.sources import read_table

LABELS = ["negative", "neutral", "positive"]
log = logging.getLogger(__name__)


def post_text(posts: DataFrame) -> DataFrame:
    """Posts with a ``text`` column: the body without links, followed by its lower-cased
    hashtags."""
    body = F.regexp_replace(F.coalesce(F.col("body"), F.lit("")), r"https?://\S+", " ")
    return posts.withColumn("text", F.concat_ws(" ", body, F.array_join(normalized_tags("hashtags"), " ")))


def sentiment_pipeline(num_features: int = 1 << 18, reg_param: float = 0.05) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}#']+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features, binary=True)
    label = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=reg_param,
                            elasticNetParam=0.0, family="multinomial")
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=LABELS)
    return Pipeline(stages=[tokens, tf, label, lr, back])


def fit_sentiment(posts: DataFrame, labels: DataFrame, holdout_modulus: int = 5
                  ) -> tuple[PipelineModel, float]:
    """Train on the labelled posts outside the holdout; return the model and its accuracy
    on the held-out labelled posts."""
    # Few posts are labelled: join first, so that only those are deduplicated and kept.
    few = posts.select("tweet_id", "body", "hashtags").join(labels.select("tweet_id", "sentiment"), "tweet_id")
    labelled = post_text(few.dropDuplicates(["tweet_id"])).select("tweet_id", "text", "sentiment").persist()
    held = F.pmod(F.col("tweet_id"), F.lit(holdout_modulus)) == 0
    train, test = labelled.filter(~held), labelled.filter(held)
    model = sentiment_pipeline().fit(train)
    scored = model.transform(test)
    accuracy = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                 metricName="accuracy").evaluate(scored)
    labelled.unpersist()
    log.info("sentiment held-out accuracy %.4f", accuracy)
    return model, accuracy


def score_posts(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``(tweet_id, sentiment)`` for every distinct post."""
    scored = model.transform(post_text(distinct_posts(posts, "tweet_id", "body", "hashtags"))
                             .withColumn("sentiment", F.lit(LABELS[0])))
    return scored.select("tweet_id", F.col("predicted").alias("sentiment"))


def train_sentiment_model(spark: SparkSession, tables_dir: str, model_path: str | None = None
                          ) -> tuple[PipelineModel, float]:
    """Fit the model on the tables in ``tables_dir``; save it to ``model_path`` when given."""
    model, accuracy = fit_sentiment(read_table(spark, tables_dir, "tweets"),
                                    read_table(spark, tables_dir, "tweet_labels"))
    if model_path:
        model.write().overwrite().save(model_path)
    return model, accuracy


def load_sentiment_model(path: str) -> PipelineModel:
    """A model saved by ``train_sentiment_model``, ready for ``score_posts``."""
    return PipelineModel.load(path)


def _model(spark: SparkSession, tables_dir: str, model_path: str | None) -> PipelineModel:
    return load_sentiment_model(model_path) if model_path else train_sentiment_model(spark, tables_dir)[0]


def tweet_sentiment_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """A sentiment for every distinct post, from a model trained on the labelled posts (or
    the saved model at ``model_path``)."""
    return score_posts(_model(spark, tables_dir, model_path), read_table(spark, tables_dir, "tweets"))


def daily_sentiment_share(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per day (of a usable post time), distinct posts and the shares predicted negative,
    neutral and positive (model trained on the labelled posts, or loaded from ``model_path``)."""
    model = _model(spark, tables_dir, model_path)
    posts = with_post_time(distinct_posts(read_table(spark, tables_dir, "tweets"),
                                          "tweet_id", "body", "hashtags", "posted_text"))
    scored = model.transform(post_text(posts).select("day", "text", F.lit(LABELS[0]).alias("sentiment"))) \
        .select("day", F.col("predicted").alias("sentiment"))
    shares = [F.avg((F.col("sentiment") == s).cast("double")).alias(f"{s}_share") for s in LABELS]
    return scored.groupBy("day").agg(F.count(F.lit(1)).alias("posts"), *shares)
