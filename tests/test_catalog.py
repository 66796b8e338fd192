"""The report catalogue and the command-line runner."""

from __future__ import annotations

import inspect

from larkspur.__main__ import main
from larkspur.catalog import reports


def test_every_report_takes_session_and_folder():
    catalog = reports()
    assert len(catalog) >= 70
    for name, fn in catalog.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "base_dir"], name


def test_list_command(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "user_behaviour_features" in out and "spam_classifier" in out


def test_run_command_writes_the_report(spark, sf_tiny):
    import os
    import tempfile

    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "brand_reach")
    assert main(["run", "brand_reach", sf_tiny, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["brand", "event_count", "user_count", "purchase_count",
                               "purchase_value"]
    assert written.count() > 0
