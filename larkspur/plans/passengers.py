"""Ship-passenger reports (``passengers``): cleaning, coding and survival model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import decimal_number, exact_mean
from larkspur.models.classification import (
    confusion_cells,
    fit_logistic,
    positive_probability,
    predicted_class,
)
from larkspur.models.encoding import add_indicators, category_codes, collect_levels
from larkspur.models.regression import assemble
from larkspur.operators.split import train_test_split
from larkspur.operators.tables import drop_incomplete, fill_by_column
from larkspur.session import run_folder
from larkspur.sources.tables import read_table

MODEL_COLUMNS = ["passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch", "fare",
                 "embarked"]
CATEGORIES = ["sex", "embarked"]
DEFAULTS = {"age": 0.0, "fare": 0.0, "cabin": "U", "embarked": "S"}


def passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers")


def ticket_number_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket text as a number where the whole trimmed value is a decimal number."""
    p = passengers(spark, base_dir)
    return p.select("passenger_id", "ticket", decimal_number("ticket").alias("ticket_number"))


TICKET_NUMBER_CAST_SQL = r"""
SELECT passenger_id, ticket,
       CASE WHEN regexp_matches(trim(ticket), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN TRY_CAST(trim(ticket) AS DOUBLE) END AS ticket_number
FROM passengers
"""


def passenger_survival_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers, survivors, survival rate and mean fare per (sex, class)."""
    return passengers(spark, base_dir).groupBy("sex", "pclass").agg(
        F.count(F.lit(1)).alias("passenger_count"),
        F.count_if(F.col("survived") == 1).alias("survivors"),
        exact_mean("fare").alias("avg_fare")) \
        .select("sex", "pclass", "passenger_count", "survivors",
                (F.col("survivors") / F.col("passenger_count")).alias("survival_rate"),
                "avg_fare")


PASSENGER_SURVIVAL_RATES_SQL = """
SELECT sex, pclass, CAST(count(*) AS BIGINT) AS passenger_count,
       CAST(count(*) FILTER (WHERE survived = 1) AS BIGINT) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS survival_rate,
       CAST(sum(CAST(fare AS DECIMAL(26,8))) AS DOUBLE) / count(fare) AS avg_fare
FROM passengers GROUP BY sex, pclass
"""


def complete_passenger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's columns, rows with any null (or NaN) among them dropped."""
    return drop_incomplete(passengers(spark, base_dir), MODEL_COLUMNS)


COMPLETE_PASSENGER_ROWS_SQL = """
SELECT passenger_id, survived, pclass, sex, age, sibsp, parch, fare, embarked
FROM passengers
WHERE passenger_id IS NOT NULL AND survived IS NOT NULL AND pclass IS NOT NULL
  AND sex IS NOT NULL AND age IS NOT NULL AND NOT isnan(age) AND sibsp IS NOT NULL
  AND parch IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare) AND embarked IS NOT NULL
"""


def passenger_defaults_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls (and NaN) in age, fare, cabin and embarked replaced by constants."""
    return fill_by_column(passengers(spark, base_dir), DEFAULTS)


PASSENGER_DEFAULTS_FILLED_SQL = """
SELECT passenger_id, survived, pclass, name, sex,
       CASE WHEN age IS NULL OR isnan(age) THEN 0.0 ELSE age END AS age,
       sibsp, parch, ticket,
       CASE WHEN fare IS NULL OR isnan(fare) THEN 0.0 ELSE fare END AS fare,
       coalesce(cabin, 'U') AS cabin, coalesce(embarked, 'S') AS embarked
FROM passengers
"""


def passenger_category_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency codes of sex and port of embarkation on the complete rows."""
    return category_codes(complete_passenger_rows(spark, base_dir), CATEGORIES)


PASSENGER_CATEGORY_CODES_SQL = f"""
WITH c AS ({COMPLETE_PASSENGER_ROWS_SQL})
SELECT column_name, value, value_count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value) - 1
            AS INTEGER) AS code
FROM (SELECT 'sex' AS column_name, sex AS value, CAST(count(*) AS BIGINT) AS value_count
      FROM c GROUP BY sex
      UNION ALL
      SELECT 'embarked', embarked, CAST(count(*) AS BIGINT) FROM c GROUP BY embarked)
"""


def _design(rows: DataFrame, levels) -> tuple[DataFrame, list[str]]:
    with_ind, names = add_indicators(rows, levels, CATEGORIES)
    sex = [n for n in names if n.startswith("sex_")]
    port = [n for n in names if n.startswith("embarked_")]
    order = ["pclass", *sex, "age", "sibsp", "parch", "fare", *port]
    return with_ind.withColumns({c: F.col(c).cast("double") for c in order}), order


def passenger_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complete passenger as (id, label, numeric feature array with one-hot sex and port)."""
    rows = complete_passenger_rows(spark, base_dir)
    levels = collect_levels(category_codes(rows, CATEGORIES))
    design, order = _design(rows, levels)
    return design.select("passenger_id", F.col("survived").alias("label"),
                         F.array(*order).alias("features"))


def passenger_survival_classifier(spark: SparkSession, base_dir: str, seed: int = 42,
                                  codes_on_all_rows: bool = False) -> DataFrame:
    """Confusion matrix and class totals of a logistic survival model (70/30 split).

    Codes come from the training rows; ``codes_on_all_rows`` codes from every
    complete row instead.
    """
    rows = complete_passenger_rows(spark, base_dir)
    train, test = train_test_split(rows, "passenger_id", seed, 0.3)
    levels = collect_levels(category_codes(rows if codes_on_all_rows else train, CATEGORIES))
    train_design, order = _design(train, levels)
    test_design, _ = _design(test, levels)
    model = fit_logistic(assemble(train_design.withColumn("label", F.col("survived").cast("double")),
                                  order), "features", "label")
    scored = positive_probability(model.transform(assemble(test_design, order)))
    scored = scored.withColumn("predicted", predicted_class())
    cells = confusion_cells(scored, "survived", "predicted")
    out = f"{run_folder(spark, 'passenger_survival_classifier', base_dir, str(seed), str(codes_on_all_rows))}/confusion"
    actual_total = F.sum("row_count").over(_by("actual"))
    predicted_total = F.sum("row_count").over(_by("predicted"))
    cells.select("actual", "predicted", "row_count",
                 actual_total.cast("bigint").alias("actual_total"),
                 predicted_total.cast("bigint").alias("predicted_total")) \
        .write.parquet(out)
    return spark.read.parquet(out)


def _by(col: str):
    from pyspark.sql import Window

    # The confusion grid has four rows; these windows never see more.
    return Window.partitionBy(col)


PASSENGER_FEATURE_ROWS_SQL = f"""
WITH c AS ({COMPLETE_PASSENGER_ROWS_SQL}),
codes AS ({PASSENGER_CATEGORY_CODES_SQL}),
levels AS (SELECT column_name,
                  list(value ORDER BY code) FILTER (WHERE code < m - 1) AS vals
           FROM (SELECT *, count(*) OVER (PARTITION BY column_name) AS m FROM codes)
           GROUP BY column_name)
SELECT passenger_id, survived AS label,
       list_concat(
         [CAST(pclass AS DOUBLE)],
         list_transform((SELECT vals FROM levels WHERE column_name = 'sex'),
                        lambda v: CASE WHEN v = sex THEN 1.0 ELSE 0.0 END),
         [age, CAST(sibsp AS DOUBLE), CAST(parch AS DOUBLE), fare],
         list_transform((SELECT vals FROM levels WHERE column_name = 'embarked'),
                        lambda v: CASE WHEN v = embarked THEN 1.0 ELSE 0.0 END)) AS features
FROM c
"""


# Report functions of this module, by name.
REPORTS = [
    "ticket_number_cast",
    "passenger_survival_rates",
    "complete_passenger_rows",
    "passenger_defaults_filled",
    "passenger_category_codes",
    "passenger_feature_rows",
    "passenger_survival_classifier",
]
