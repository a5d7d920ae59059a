"""Flag bot edits from event features: a logistic regression trained with Spark ML.

Events are de-duplicated by ``meta.id`` and split by a stable hash of that id (the same FNV-1a hash
as the event sample), so the split never depends on partitioning or run. Features are built with
column expressions; the one join adds how often each edit summary occurs, since bots mostly leave
stock summaries. Training and scoring are distributed (``pyspark.ml``); equal features give equal
scores because the fitted model is a fixed function of them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.hashing import fnv1a64_unit
from driftwood.plans.events import distinct_events
from driftwood.session import scratch_root
from driftwood.sources.tables import load

HOLDOUT_SHARE = 0.2
NUMERIC_FEATURES = [
    "f_bot_name",
    "f_ip_user",
    "f_comment_missing",
    "f_comment_len",
    "f_comment_freq",
    "f_minor",
    "f_minor_missing",
    "f_main_namespace",
    "f_size_change",
    "f_new_page",
]
CATEGORICAL = ["type", "server_name"]
# Tasks that share the events of one stock summary.
SALTS = 16

# A user name that is an IPv4 or IPv6 address (anonymous edits).
IP_PATTERN = r"^(\d{1,3}(\.\d{1,3}){3}|[0-9A-Fa-f:]+:[0-9A-Fa-f:]*)$"


def event_features(events: DataFrame) -> DataFrame:
    """One row per distinct event with the label, the split flag and the model features."""
    ev = distinct_events(events, "user", "comment", "minor", "type", "namespace", "length", "server_name", "bot")
    freq = ev.where("comment IS NOT NULL").groupBy("comment").agg(F.count(F.lit(1)).alias("_freq"))
    # Only summaries used more than once need the join; each is there once per salt.
    stock = freq.where("_freq > 1").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    ev = ev.withColumn("_salt", F.pmod(F.xxhash64("meta_id"), F.lit(SALTS)).cast("int")).join(stock, ["comment", "_salt"], "left")
    delta = F.col("length.new") - F.coalesce(F.col("length.old"), F.lit(0))
    return ev.select(
        "meta_id",
        F.col("bot").cast("double").alias("label"),
        (fnv1a64_unit("meta_id") < F.lit(HOLDOUT_SHARE)).alias("held_out"),
        F.coalesce(F.col("type"), F.lit("unknown")).alias("type"),
        F.coalesce(F.col("server_name"), F.lit("unknown")).alias("server_name"),
        F.coalesce(F.col("user"), F.lit("")).rlike("(?i)bot$").cast("double").alias("f_bot_name"),
        F.coalesce(F.col("user"), F.lit("")).rlike(IP_PATTERN).cast("double").alias("f_ip_user"),
        (F.col("comment").isNull() | (F.trim(F.col("comment")) == "")).cast("double").alias("f_comment_missing"),
        F.log1p(F.coalesce(F.length("comment"), F.lit(0))).alias("f_comment_len"),
        F.log1p(F.when(F.col("comment").isNull(), F.lit(0)).otherwise(F.coalesce("_freq", F.lit(1)))).alias("f_comment_freq"),
        F.coalesce(F.col("minor").cast("double"), F.lit(0.0)).alias("f_minor"),
        F.col("minor").isNull().cast("double").alias("f_minor_missing"),
        (F.coalesce(F.col("namespace"), F.lit(-1)) == 0).cast("double").alias("f_main_namespace"),
        F.log1p(F.abs(F.coalesce(delta, F.lit(0)))).alias("f_size_change"),
        (F.col("length").isNotNull() & F.col("length.old").isNull()).cast("double").alias("f_new_page"),
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def bot_edit_classifier(events: DataFrame) -> DataFrame:
    """Train on the events outside the hold-out share and score the held-out ones."""
    scratch_root(events.sparkSession)
    feats = event_features(events).checkpoint()
    train = feats.where(~F.col("held_out") & F.col("label").isNotNull())
    held = feats.where(F.col("held_out"))
    model = _pipeline().fit(train)
    scored = model.transform(held)
    return scored.select("meta_id", vector_to_array("probability").getItem(1).alias("bot_score"), "label")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``bot_score`` against the bot flag on scored rows."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored.where(F.col("label").isNotNull()))


def bot_edit_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bot_edit_classifier(load(spark, tables_dir, "change_events")).select("meta_id", "bot_score")
