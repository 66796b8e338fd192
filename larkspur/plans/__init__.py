"""End-to-end reports: one function (spark, base_dir) -> DataFrame per report."""
