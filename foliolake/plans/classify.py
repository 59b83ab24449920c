"""Predicting a category for curated CSV books from the web catalogue.

Curated CSV books all carry category 'Unknown'. A multinomial naive Bayes
model over TF-IDF of hashed word tokens is fitted on the current web
products (title and description, labelled by their breadcrumb category) and
applied to the books' titles. Fitting is one distributed pass for term
counts and one for the per-class sums; the model (classes x features) is a
fixed size set by ``features``, whatever the data volume.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.plans.books import books_curated
from foliolake.plans.web import web_latest_by_upc

TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def labelled_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current web products with a known category, as (id, text, category)."""
    products = web_latest_by_upc(spark, tables_dir).where(
        F.col("category").isNotNull() & (F.col("category") != "Unknown") & (F.col("category") != "")
    )
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    return products.select(F.col("upc").alias("id"), text.alias("text"), "category")


def category_pipeline(features: int = 1 << 16, smoothing: float = 1.0) -> Pipeline:
    """Tokens, hashed term frequencies, TF-IDF, then multinomial naive Bayes on ``label``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, minTokenLength=2),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def fit_category_model(train: DataFrame, features: int = 1 << 16) -> tuple[list[str], PipelineModel]:
    """Category labels (by index) and the fitted text model."""
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    return list(indexer.labels), category_pipeline(features).fit(indexer.transform(train))


def predict_categories(model: tuple[list[str], PipelineModel], rows: DataFrame) -> DataFrame:
    """Add predicted_category and its probability to rows with a ``text`` column."""
    labels, fitted = model
    scored = fitted.transform(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return back.transform(scored).withColumn("probability", F.array_max(vector_to_array("probability")))


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predicted category, with its probability, for every curated CSV book."""
    model = fit_category_model(labelled_products(spark, tables_dir))
    books = books_curated(spark, tables_dir).select(
        "isbn", "title", F.coalesce("title", F.lit("")).alias("text")
    )
    return predict_categories(model, books).select("isbn", "title", "predicted_category", "probability")


def holdout_accuracy(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on products held out by a hash of their UPC."""
    data = labelled_products(spark, tables_dir)
    bucket = F.abs(F.xxhash64("id")) % 1000
    test_mask = bucket < int(test_share * 1000)
    train, test = data.where(~test_mask), data.where(test_mask)
    model = fit_category_model(train)
    scored = predict_categories(model, test.withColumnRenamed("category", "truth"))
    joined = scored
    acc = joined.select(F.avg((F.col("predicted_category") == F.col("truth")).cast("double"))).first()[0]
    majority = train.groupBy("category").count().orderBy(F.desc("count"), "category").first()["category"]
    base = test.select(F.avg((F.col("category") == majority).cast("double"))).first()[0]
    return float(acc or 0.0), float(base or 0.0)
