"""Fill blank product categories from product names and brands.

A multinomial Naive Bayes model (Spark ML) learns categories from the feed
records whose category is present: the features are the words of the product
name and the brand, hashed. Training is one distributed aggregation of word
counts per category, and prediction is a per-row expression, so both scale
with the cluster. Records whose category is empty or white space get the
predicted category.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


def is_blank(c: Column) -> Column:
    """Null, empty or only white space."""
    return c.isNull() | c.rlike(r"(?U)\A\s*\z")


def _features_text() -> Column:
    brand = F.concat(F.lit(" brand_"), F.regexp_replace(F.lower(F.coalesce("brand", F.lit(""))),
                                                       r"(?U)\W+", "_"))
    return F.concat(F.coalesce("product_name", F.lit("")), brand)


def train_category_model(rows: DataFrame) -> PipelineModel:
    """Fit the model on rows with a present category."""
    present = rows.where(~is_blank(F.col("category"))).withColumn("_key", F.lower(F.trim("category")))
    # Spellings of one category are one class, named by the most frequent of them.
    spellings = present.groupBy("_key", "category").count().groupBy("_key").agg(
        F.max_by("category", F.struct("count", "category")).alias("_class"))
    labelled = present.join(spellings, "_key").withColumn("_text", _features_text())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="_class", outputCol="_label"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}_]+", minTokenLength=1),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                   probabilityCol="_prob", rawPredictionCol="_raw", smoothing=1.0),
    ])
    return pipeline.fit(labelled)


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `predicted_category` to every row."""
    labels = model.stages[0].labels
    # The label indexer is for training only: rows to fill have no label.
    scored = PipelineModel(model.stages[1:]).transform(rows.withColumn("_text", _features_text()))
    named = IndexToString(inputCol="_pred", outputCol="predicted_category", labels=labels).transform(scored)
    return named.drop("_text", "_words", "_features", "_raw", "_prob", "_pred")


def impute_categories(rows: DataFrame) -> DataFrame:
    """Rows with blank categories filled: row_seq, product_id, product_name,
    brand, category (filled) and imputed (true where it was predicted).

    If no row has a category there is nothing to learn from: blanks stay."""
    if rows.where(~is_blank(F.col("category"))).isEmpty():
        return rows.select("row_seq", "product_id", "product_name", "brand", "category", F.lit(False).alias("imputed"))
    model = train_category_model(rows)
    scored = predict_categories(model, rows)
    blank = is_blank(F.col("category"))
    return scored.select(
        "row_seq", "product_id", "product_name", "brand",
        F.when(blank, F.col("predicted_category")).otherwise(F.col("category")).alias("category"),
        blank.alias("imputed"))
