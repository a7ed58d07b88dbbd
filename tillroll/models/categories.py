"""Predict a product's category from its name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    when,
)

from tillroll.analytics.catalog import current_products
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.skew import join_lookup
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize, materialize_with_metrics

# In scripts written without spaces, each character is treated as a word.
_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{M}\p{N}]+"
# Pseudo-count, in product names, for smoothing each word's counts towards the category priors.
_SMOOTHING = 5.0


def predict_categories(products: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to products using naive Bayes on the words of ``product_name``.

    The model is a table of word-category weights, so the vocabulary can be any size. It is smoothed
    towards the category priors, which gives a word zero weight in categories where it never
    occurred. Only categories that share a word with the name need scoring, plus the largest
    category, which outscores all remaining ones and is the fallback for names with no known word.
    """
    category_sizes, metrics = materialize_with_metrics(
        train_df.groupBy("category").agg(count("*").alias("size")),
        products=F.sum("size"),
    )
    majority_class = category_sizes.orderBy(desc("size"), "category").first()
    if majority_class is None:
        return products.withColumn("predicted_category", lit(None).cast("string"))

    def explode_words(df: DataFrame) -> DataFrame:
        words = regexp_extract_all(lower("product_name"), lit(_WORD), 0)
        return df.withColumn("word", explode(array_distinct(words)))

    # Integer sums are order-independent, so identical names always get the same score.
    def to_fixed_point(log_odds):
        return F.round(log_odds * 1e6).cast("long")

    prior_count = _SMOOTHING * col("size") / metrics["products"]
    word_counts = explode_words(train_df).groupBy("word", "category").count()
    model = join_lookup(word_counts, category_sizes, ["category"]).select(
        "word",
        col("category").alias("predicted_category"),
        "size",
        to_fixed_point(log1p(col("count") / prior_count)).alias("evidence"),
    )
    fallback = products.select(
        "product_id",
        lit(majority_class.category).alias("predicted_category"),
        lit(majority_class.size).alias("size"),
        lit(0).alias("evidence"),
    )
    scores = (
        join_lookup(
            explode_words(products).select("product_id", "word"), model, ["word"]
        )
        .drop("word")
        .unionByName(fallback)
        .groupBy("product_id", "predicted_category")
        .agg((to_fixed_point(log(F.max("size"))) + F.sum("evidence")).alias("score"))
    )
    predictions = top_k_per_group(
        scores, ["product_id"], [desc("score"), "predicted_category"], 1
    )
    return products.join(
        predictions.select("product_id", "predicted_category"), "product_id"
    )


def predict_catalog_categories(catalog: DataFrame) -> DataFrame:
    """Predict a category for every product, and report its dataset split as ``role``.

    Products without a category are ``unlabelled``. Of the others, ids divisible by five are held
    out as ``test``, and the rest are ``train``.
    """
    split = (
        when(coalesce("category", lit("")) == "", "unlabelled")
        .when(col("product_id") % 5 == 0, "test")
        .otherwise("train")
    )
    products = materialize(
        current_products(catalog).drop("price").withColumn("role", split)
    )
    predictions = predict_categories(products, products.filter(col("role") == "train"))
    return predictions.select("product_id", "category", "role", "predicted_category")


def category_from_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's catalog category and the category predicted from its name."""
    return predict_catalog_categories(Shop(spark, data_dir).catalog)
