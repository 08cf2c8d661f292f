"""Plan checks: ranked and deduplicated results never gather data rows into one partition,
and scans read only the columns a job uses."""

import os

import pytest

from tabml.plans import customers, housing


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [customers.split_assignments, housing.sample_exact, housing.kmeans_predict],
)
def test_no_single_partition_exchange_over_rows(spark, sf001, job):
    df = job(spark, sf001)
    df.count()
    lines = [line for line in physical(df).splitlines() if line.strip()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only per-bucket totals (one row per range bucket) may meet in one partition
            child = lines[i + 1]
            assert "HashAggregate" in child and "_pb" in child, child


def test_scan_reads_only_used_columns(spark, sf001):
    plan = physical(housing.kmeans_predict(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema:")[1]
        assert "median_house_value" not in read and "population" not in read


def test_entry_data_folder_exists(sf001):
    assert os.path.isdir(sf001)
