"""Pages of a stored sort order."""

from __future__ import annotations

import pytest

from access_recon.operators import paging
from access_recon.sources.tables import read_table
from table_folders import data_dir


@pytest.mark.parametrize("order_by", [None, [("domain_id", False), ("date_created", True)], [("is_active", True)]])
def test_every_page_equals_a_full_sort(spark, scratch_dir, order_by):
    hosts = read_table(spark, data_dir("odd"), "hosts").select("id", "domain_id", "date_created", "is_active")
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf, "false")  # as for a table of many ranges
    table = paging.SortedTable(hosts, f"{scratch_dir}/sorted", order_by)
    spark.conf.unset(conf)
    assert len(table.counts) > 4
    everything = hosts.orderBy(*paging.sort_columns(order_by)).collect()
    for page, limit in ((1, 7), (3, 50), (40, 13), (2, 400), (-1, 0), (9999, 20), (1, 5000)):
        number, size = paging.normalize(page, limit)
        assert table.page(page, limit).collect() == everything[(number - 1) * size:number * size]


def test_a_deep_page_reads_its_ranges_only(spark, scratch_dir):
    table = paging.SortedTable(spark.range(100_000), f"{scratch_dir}/sorted", [("id", False)])
    last = table.page(1000, 100)
    assert [r.id for r in last.collect()] == list(range(99_900, 100_000))
    plan = last._jdf.queryExecution().executedPlan().toString()
    assert "_range" in plan.split("PartitionFilters: [")[1].split("]")[0]
