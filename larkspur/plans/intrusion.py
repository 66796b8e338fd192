"""Intrusion-session reports (``net_sessions``): profiles, scaling and k-means.

The clustering question is how many attackers produced the sessions: the
sessions are scaled to unit variance (without centring) and clustered with
two and three groups; equal-sized groups point to that many actors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.models.clustering import compare_k, fit_kmeans
from larkspur.models.outliers import group_deviations
from larkspur.operators.profile import describe_columns
from larkspur.operators.tables import complete_rows
from larkspur.operators.scaling import scale_columns
from larkspur.session import input_fingerprint, latest_run, run_folder, table_path
from larkspur.sources.tables import read_table

MEASURES = ["connection_minutes", "bytes_transferred", "kali_trace_used",
            "servers_corrupted", "pages_corrupted", "wpm_typing_speed"]
SCALED = [f"scaled_{m}" for m in MEASURES]
SEED = 7


def net_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "net_sessions")


def session_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric session column."""
    return describe_columns(net_sessions(spark, base_dir), MEASURES, exact_means=True)


SESSION_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS column_name, CAST(count({m}) AS BIGINT) AS value_count,
       CAST(sum(CAST({m} AS DECIMAL(26,8))) AS DOUBLE) / count({m}) AS mean,
       stddev_samp(CAST({m} AS DOUBLE)) AS stddev,
       CAST(min({m}) AS DOUBLE) AS min_value, CAST(max({m}) AS DOUBLE) AS max_value
FROM net_sessions""" for m in MEASURES)


def complete_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions with every measure present (location is not a measure)."""
    sessions = net_sessions(spark, base_dir)
    return sessions.where(complete_rows(sessions, MEASURES))


def scaled_session_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six measures of complete sessions divided by their sample stddev."""
    return scale_columns(complete_sessions(spark, base_dir), MEASURES, ["session_id"])


SCALED_SESSION_FEATURES_SQL = """
WITH s AS (SELECT * FROM net_sessions WHERE """ + " AND ".join(
    f"{m} IS NOT NULL" for m in MEASURES) + """),
sd AS (SELECT """ + ", ".join(f"stddev_samp(CAST({m} AS DOUBLE)) AS {m}" for m in MEASURES) + """ FROM s)
SELECT session_id, """ + ", ".join(
    f"CASE WHEN coalesce(sd.{m}, 0) > 0 THEN CAST(s.{m} AS DOUBLE) / sd.{m} ELSE 0.0 END "
    f"AS scaled_{m}" for m in MEASURES) + """
FROM s, sd
"""


def _cluster(spark: SparkSession, base_dir: str, k: int):
    points = scaled_session_features(spark, base_dir)
    return fit_kmeans(points, ["session_id"], SCALED, k, seed=SEED)


def _clusters_job(spark: SparkSession, base_dir: str, k: int) -> tuple[str, ...]:
    source = input_fingerprint(spark, table_path(base_dir, "net_sessions"))
    return "intrusion_clusters", source, str(k), str(SEED)


def intrusion_clusters(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Cluster label (0..k-1) per complete session, k = 2 by default.

    The assignment is written to the job folder and read back, so the result
    is a stable table rather than a plan that would refit on every action.
    """
    clustering = _cluster(spark, base_dir, k)
    out = f"{run_folder(spark, *_clusters_job(spark, base_dir, k))}/clusters"
    clustering.assignments.select("session_id", "cluster").write.parquet(out)
    return spark.read.parquet(out)


def stored_clusters(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """The written assignment for this input, clustering first when there is none."""
    folder = latest_run(spark, "clusters", *_clusters_job(spark, base_dir, k))
    return spark.read.parquet(f"{folder}/clusters") if folder else intrusion_clusters(spark, base_dir, k)


def intrusion_k_comparison(spark: SparkSession, base_dir: str, ks=(2, 3)) -> DataFrame:
    """Cost and smallest/largest cluster size for each k."""
    points = scaled_session_features(spark, base_dir)
    fits = compare_k(points, ["session_id"], SCALED, ks, seed=SEED)
    rows = [(len(f.centers), f.cost, min(s for s in f.sizes if s > 0), max(f.sizes)) for f in fits]
    return spark.createDataFrame(rows, "k int, cost double, min_size bigint, max_size bigint")


def session_kmeans_elbow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clustering cost and largest-group share for k = 2..10."""
    points = scaled_session_features(spark, base_dir)
    fits = compare_k(points, ["session_id"], SCALED, range(2, 11), seed=SEED)
    rows = [(k, f.cost, max(f.sizes) / sum(f.sizes)) for k, f in zip(range(2, 11), fits)]
    return spark.createDataFrame(rows, "k int, cost double, largest_share double")


def intrusion_cluster_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster (k = 2): size, mean raw measures and distinct locations."""
    clusters = stored_clusters(spark, base_dir)
    raw = complete_sessions(spark, base_dir)
    joined = raw.join(clusters, "session_id")
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.avg("connection_minutes").alias("avg_connection_minutes"),
        F.avg("bytes_transferred").alias("avg_bytes_transferred"),
        F.avg(F.col("kali_trace_used").cast("double")).alias("share_kali_trace"),
        F.avg("servers_corrupted").alias("avg_servers_corrupted"),
        F.avg("pages_corrupted").alias("avg_pages_corrupted"),
        F.avg("wpm_typing_speed").alias("avg_wpm_typing_speed"),
        F.count_distinct("location").alias("location_count"))


# Distance, in standard deviations over all six measures, from which a session fits no attacker.
UNUSUAL_FROM = 6.0


def intrusion_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each complete session is from the habits of the attacker it fits best, and whether it fits neither.

    Unusual sessions may come from a further attacker or from faulty records.
    """
    scored = group_deviations(complete_sessions(spark, base_dir), ["session_id"], MEASURES, groups=2, seed=SEED)
    return scored.select("session_id", F.col("score").alias("anomaly_score"),
                         (F.col("score") > UNUSUAL_FROM).alias("is_unusual"))


# Report functions of this module, by name.
REPORTS = [
    "session_profile",
    "scaled_session_features",
    "intrusion_clusters",
    "intrusion_k_comparison",
    "intrusion_cluster_profiles",
    "session_kmeans_elbow",
    "intrusion_outliers",
]
