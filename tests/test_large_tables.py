"""Jobs whose tasks must not grow with the table, on small made-up clicks that count as a large table."""

import pyarrow as pa
import pytest
from tables_util import bag, clicks_rows, write_tables

from eventide import tables
from eventide.plans import io, journeys, running, windowed


@pytest.fixture(scope="module")
def clicks(spark, tmp_path_factory):
    items = [(f"u{i * i % 7}", f"./prod?id={i * 5 % 11}", 1_000 * i + i * i % 977 - 3_000 * (i % 4)) for i in range(400)]
    return write_tables(spark, str(tmp_path_factory.mktemp("clicks")), {"click_events": clicks_rows(items)})


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [windowed.window_early_fire, windowed.window_pv_per_uv, running.over_rows_avg, io.clicks_to_kafka,
                                 ])
def test_a_larger_table_gets_more_tasks(spark, clicks, monkeypatch, job):
    few = job(spark, clicks)
    expected = bag(few.collect(), few.columns)
    assert ", 20)" not in plan(few) and " 20)" not in plan(few)
    monkeypatch.setattr(tables, "TASK_ROWS", 20)
    many = job(spark, clicks)
    assert " 20)" in plan(many) or ", 20," in plan(many)
    assert bag(many.collect(), many.columns) == expected


def test_a_window_is_one_row_until_it_is_counted(spark, clicks):
    assert plan(windowed.window_early_fire(spark, clicks)).count("Exchange") == 1


def test_busy_keys_are_those_with_more_rows_than_a_task(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 5)
    rows = spark.createDataFrame([(k,) for k in ["a"] * 6 + ["b"] * 5 + [None] * 9 + [""] * 7], "k string")
    assert {r.busy for r in tables.busy_keys(rows, "k").collect()} == {"a", ""}
    assert tables.busy_keys(rows.limit(0), "k").collect() == []


def test_each_pair_of_products_is_joined_once(spark, clicks):
    together = journeys.products_viewed_together(spark, clicks)
    assert "(product_id" in plan(together) and " < other_id" in plan(together)
    found = {(r.product_id, r.other_id): r.sessions for r in together.collect()}
    assert found and all(found[b, a] == n for (a, b), n in found.items())


def test_rows_are_shuffled_once_for_the_periodic_report(spark, clicks, monkeypatch):
    report = running.periodic_user_pv(spark, clicks)
    expected = bag(report.collect(), report.columns)
    final = plan(report).split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    report = running.periodic_user_pv(spark, clicks)
    assert bag(report.collect(), report.columns) == expected
    assert plan(report).split("== Initial Plan ==")[0].count("Exchange hashpartitioning") > 1
