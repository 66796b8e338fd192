"""larkspur: Spark-native data preparation, feature building and model reports.

The library turns raw tables (shop event logs, labelled text, specification
tables) into cleaned tables, per-entity behaviour features, encoded feature
vectors, and fitted regression, classification and clustering models whose
reports come back as DataFrames.  All heavy work runs as Spark DataFrame or
MLlib jobs; only model-sized values (coefficients, centres, vocab sizes) ever
reach the driver.

Subpackages
-----------
sources    reading and writing files, declared schemas, ingest with quarantine
functions  column expressions (text length, split buckets, tokens, casts)
operators  table operators: projections, fills, rankings, profiles, features
models     MLlib-backed fits and their reports (terms, metrics, clusters)
plans      end-to-end jobs over named tables, one function per report
streaming  Structured Streaming jobs over the event log and message corpus
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]
