"""A three-class sentiment classifier trained on human consensus labels.

A multinomial logistic regression (Spark ML, distributed training) that sees
the body text only: the lexicon scorer's compound score, and the words
themselves if they help. Whether they do, and how strongly to regularise, is
decided by cross-validation within the training posts; the hold-out posts
have no part in it.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions import columns as fc
from postmood.operators import loads
from postmood.operators.scoring import Scorer
from postmood.plans.annotations import VALID_LABELS, labelled_bodies
from postmood.plans.topics import subject_words
from postmood.session import work_root
from postmood.sources.tables import Tables

HOLD_OUT_LAST_CHARS = "0123456"
#: Sets of features and strengths of regularisation to choose from.
FEATURE_SETS = [["lex_score"], ["lex_score", "word_counts"]]
REGULARISATION = [0.1, 1.0]
FOLDS = 3
#: With fewer training posts there is nothing to choose by: the first of each is used.
MIN_POSTS_TO_CHOOSE = 50


def is_hold_out(post_id: str = "post_id"):
    """Hold-out posts: the id ends in a character '0' to '6'."""
    return F.substring(F.col(post_id), -1, 1).isin(*HOLD_OUT_LAST_CHARS)


def text_features(docs: DataFrame, key: str, text: str, scorer: Scorer) -> DataFrame:
    """``docs`` plus the feature columns computed from ``text`` (key unique)."""
    scored = scorer.score_keyed(docs, key, text, out="lex_score")
    return scored.withColumn("lex_score", F.coalesce(F.col("lex_score").cast("double"), F.lit(0.0))).withColumn("words", subject_words(text))


def _fit(posts: DataFrame) -> PipelineModel:
    """The model with the features and regularisation that do best on posts
    they were not fitted to."""
    count = HashingTF(inputCol="words", outputCol="word_counts", numFeatures=4096, binary=True)
    assemble = VectorAssembler(inputCols=FEATURE_SETS[0], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial", regParam=REGULARISATION[0], maxIter=50)
    pipeline = Pipeline(stages=[count, assemble, lr])
    if posts.count() < MIN_POSTS_TO_CHOOSE:
        return pipeline.fit(posts)
    grid = ParamGridBuilder().addGrid(assemble.inputCols, FEATURE_SETS).addGrid(lr.regParam, REGULARISATION).build()
    judge = MulticlassClassificationEvaluator(labelCol="label_index", metricName="accuracy")
    search = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=judge, numFolds=FOLDS, foldCol="fold", parallelism=4)
    return search.fit(posts.withColumn("fold", F.pmod(F.xxhash64("post_id"), F.lit(FOLDS)).cast("int"))).bestModel


def _label_index():
    return F.coalesce(*[F.when(F.col("label") == lab, F.lit(float(i))) for i, lab in enumerate(VALID_LABELS)])


def _predictions(model: PipelineModel, feats: DataFrame) -> DataFrame:
    out = model.transform(feats)
    probs = vector_to_array("probability")
    best = F.array_max(probs)
    idx = F.array_position(probs, best) - 1
    names = F.array(*[F.lit(lab) for lab in VALID_LABELS])
    return out.select("*", F.get(names, idx.cast("int")).alias("predicted"), best.alias("confidence"))


def train_classifier(annotations: DataFrame, raw: DataFrame, listings: DataFrame, scorer: Scorer,
                     model_root: str) -> DataFrame:
    """Train on non-hold-out labelled posts, save the model, return hold-out predictions.

    The model becomes the current one under ``model_root`` once it is saved
    completely; earlier ones stay.
    """
    labelled = labelled_bodies(annotations, raw, listings)
    feats = text_features(labelled, "post_id", "body", scorer).withColumn("label_index", _label_index())
    # Fitting iterates over the training rows and the hold-out is predicted
    # afterwards: checkpoint the features once (to the shared checkpoint
    # folder) rather than recompute labels, bodies and scores for each pass.
    spark = feats.sparkSession
    work_root(spark)
    feats = feats.checkpoint(eager=True)
    model = _fit(feats.where(~is_hold_out()))
    path = f"{model_root}/model-{uuid.uuid4().hex[:12]}"
    model.write().save(path)
    loads.replace_stage(spark.createDataFrame([(path,)], "path string"), f"{model_root}/current")
    held = _predictions(model, feats.where(is_hold_out()))
    return held.select("post_id", "label", "predicted")


def has_model(spark: SparkSession, model_root: str) -> bool:
    return bool(loads.all_versions(spark, f"{model_root}/current"))


def predict_labels(raw: DataFrame, scorer: Scorer, model_root: str) -> DataFrame:
    """Predicted label and its probability for every scorable raw post, by the
    current model under ``model_root``."""
    posts = raw.where(fc.body_passes("text_content")).select(F.col("id").alias("post_id"), "text_content")
    feats = text_features(posts, "post_id", "text_content", scorer)
    path = loads.read_stage(raw.sparkSession, f"{model_root}/current").first()["path"]
    return _predictions(PipelineModel.load(path), feats).select("post_id", "predicted", "confidence")


# ---------------------------------------------------------------------------
# Entry points over a folder of tables
# ---------------------------------------------------------------------------

def model_root_of(spark: SparkSession, tables_dir: str) -> str:
    """Where the models trained on the tables of a folder are kept."""
    return f"{work_root(spark)}/sentiment-model-{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def train_sentiment_classifier_at(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return train_classifier(t.annotations, t.raw_posts, t.listings, Scorer(t.lexicon, t.rule_words), model_root or model_root_of(spark, tables_dir))


def predict_sentiment_labels_at(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
    """Predict with the model trained on the same tables; train it first if there is none."""
    t = Tables(spark, tables_dir)
    root = model_root or model_root_of(spark, tables_dir)
    if not has_model(spark, root):
        train_sentiment_classifier_at(spark, tables_dir, root)
    return predict_labels(t.raw_posts, Scorer(t.lexicon, t.rule_words), root)
