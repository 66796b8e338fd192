"""Advertisement-text reports (``ad_texts``): lengths and an accept/reject model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import text_length
from larkspur.models.classification import binary_outcomes
from larkspur.models.text import fit_text_classifier, score_texts
from larkspur.operators.split import train_test_split
from larkspur.session import run_folder
from larkspur.sources.tables import read_table

SPLIT_SEED = 777
TEST_FRACTION = 0.4


def ad_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_texts")


def ad_length_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ads, mean character length and mean space-separated token count per label."""
    ads = ad_texts(spark, base_dir).where(F.col("text").isNotNull())
    tokens = F.size(F.filter(F.split("text", " "), lambda t: t != F.lit("")))
    return ads.groupBy("label").agg(
        F.count(F.lit(1)).alias("ad_count"), F.avg(text_length("text")).alias("avg_length"),
        F.avg(tokens).alias("avg_tokens"))


AD_LENGTH_BY_LABEL_SQL = """
SELECT label, CAST(count(*) AS BIGINT) AS ad_count, avg(length(text)) AS avg_length,
       avg(len(list_filter(string_split(text, ' '), lambda t: t <> ''))) AS avg_tokens
FROM ad_texts WHERE text IS NOT NULL GROUP BY label
"""


def ad_text_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and accuracy of the TF-IDF + length ad model (60/40, seed 777)."""
    ads = ad_texts(spark, base_dir).where(F.col("text").isNotNull()) \
        .withColumn("accepted", (F.col("label") == 1).cast("double"))
    train, test = train_test_split(ads, "ad_id", SPLIT_SEED, TEST_FRACTION)
    fitted = fit_text_classifier(train, "ad_id", "text", "accepted")
    folder = run_folder(spark, "ad_text_classifier", base_dir, str(SPLIT_SEED))
    fitted.model.save(f"{folder}/model")
    scored = score_texts(fitted.model, test, "text") \
        .select("ad_id", "label", (F.col("probability") > F.lit(0.5)).alias("predicted_accept"))
    scored.write.parquet(f"{folder}/test_predictions")
    preds = spark.read.parquet(f"{folder}/test_predictions")
    report = binary_outcomes(preds, F.col("label") == 1, F.col("predicted_accept"))
    report.write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


# Report functions of this module, by name.
REPORTS = [
    "ad_length_by_label",
    "ad_text_classifier",
]
