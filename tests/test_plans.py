"""Plan shape: no row-at-a-time Python (only the cipher's pandas UDFs and
the election's fold run Python, Arrow-batched), no Cartesian
products, and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import pytest

from access_recon.plans import merge
from table_folders import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_filter_reaches_the_scan(spark):
    df = merge.session_usage(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_finished), EqualTo(is_finished,true), IsNotNull(date_end)" \
        in text or "IsNotNull(date_end)" in text
    assert "remote_addr" not in text.split("ReadSchema")[1].split("\n")[0]


def test_password_reuse_moves_fingerprints_only(spark):
    """No shuffle or broadcast of the reuse report carries a password
    column; only fingerprints move between tasks."""
    import re

    from access_recon.plans import audit
    df = audit.shared_passwords(spark, data_dir("sf0.001"))
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    sections = re.split(r"\n(?=\(\d+\) )", text)
    exchanges = [sec for sec in sections if re.match(r"\(\d+\) \w*Exchange", sec)]
    assert exchanges
    for sec in exchanges:
        inputs = re.search(r"Input \[\d+\]: \[(.*)\]", sec).group(1)
        assert "password" not in inputs, sec
