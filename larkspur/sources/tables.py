"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema keeps jobs from depending on inference, lets
Parquet prune columns and push filters into the scan, and fails fast when an
input drifts from what the jobs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larkspur.session import table_path

SHOP_EVENTS = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

SMS_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("text", T.StringType()),
])

AD_TEXTS = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

NET_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("connection_minutes", T.DoubleType()),
    T.StructField("bytes_transferred", T.DoubleType()),
    T.StructField("kali_trace_used", T.IntegerType()),
    T.StructField("servers_corrupted", T.DoubleType()),
    T.StructField("pages_corrupted", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("wpm_typing_speed", T.DoubleType()),
])

SHIPS = T.StructType([
    T.StructField("ship_id", T.LongType()),
    T.StructField("ship_name", T.StringType()),
    T.StructField("cruise_line", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("tonnage", T.DoubleType()),
    T.StructField("passengers", T.DoubleType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("cabins", T.DoubleType()),
    T.StructField("passenger_density", T.DoubleType()),
    T.StructField("crew", T.DoubleType()),
])

AD_SPEND = T.StructType([
    T.StructField("market_id", T.LongType()),
    T.StructField("tv", T.DoubleType()),
    T.StructField("radio", T.DoubleType()),
    T.StructField("newspaper", T.DoubleType()),
    T.StructField("sales", T.DoubleType()),
])

SHOP_CUSTOMERS = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("avatar", T.StringType()),
    T.StructField("avg_session_length", T.DoubleType()),
    T.StructField("time_on_app", T.DoubleType()),
    T.StructField("time_on_website", T.DoubleType()),
    T.StructField("length_of_membership", T.DoubleType()),
    T.StructField("yearly_amount_spent", T.DoubleType()),
])

SURVEY_RESPONSES = T.StructType([
    T.StructField("resp_id", T.LongType()),
    T.StructField("age_band", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("wants_more", T.StringType()),
    T.StructField("y", T.IntegerType()),
])

PASSENGERS = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "shop_events": SHOP_EVENTS,
    "sms_messages": SMS_MESSAGES,
    "ad_texts": AD_TEXTS,
    "net_sessions": NET_SESSIONS,
    "ships": SHIPS,
    "ad_spend": AD_SPEND,
    "shop_customers": SHOP_CUSTOMERS,
    "survey_responses": SURVEY_RESPONSES,
    "passengers": PASSENGERS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema when known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def table_from_rows(spark: SparkSession, rows, schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows and a declared schema."""
    return spark.createDataFrame(list(rows), schema)
