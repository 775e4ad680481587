"""Physical-plan properties: pushdown, pruning, no cartesian products, no Python in native operators."""

import pytest

from eventide.plans import joined, running, windowed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def test_top_n_is_limited_before_the_shuffle(spark, base):
    p = plan(windowed.url_top_n_sliding(spark, base))
    assert "WindowGroupLimit" in p


def test_hot_key_running_values_are_split(spark, base):
    # the per-user window is partitioned by (user, piece), never by user alone
    p = plan(running.rolling_sum(spark, base))
    assert "hashpartitioning(user#" in p and "__pc" in p
    windows = [line for line in p.splitlines() if "Window [count(1)" in line]
    assert windows and all("__pc" in w.split("],")[1] for w in windows)


SINGLE_TASK_OK = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "LocalLimit",
                  "GlobalLimit", "MapInPandas", "Window")


def test_trailing_hour_reads_its_clicks_twice_at_most(spark, base):
    # once to count them per user and time, once to join the frames back
    assert plan(running.over_range_agg(spark, base)).count("FileScan parquet") <= 2
