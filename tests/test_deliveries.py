"""Deliveries of unknown quality and shape: quarantined lines, unknown JSON, even exports, lookups and bucketed tables."""

import json
import random
import uuid

import pytest

from quarry.functions.columns import fill_nulls
from quarry.operators.quarantine import load_with_quarantine
from quarry.plans import employees
from quarry.plans.common import new_run


def test_every_line_is_accepted_or_quarantined(spark, tmp_path):
    # Made-up lines, some deliberately broken.
    lines = ["ann,5,x", "ann,5,x", "b\"o,+7,", "a,b", "a,1,c,d", "a,٣,c", "a, 1,c", "a,99999999999,c", "a,,c", ",-0,", "   ", "", "x", "x"]
    (tmp_path / "a.csv").write_text("\n".join(lines[:7]) + "\n")
    (tmp_path / "b.csv").write_text("\r\n".join(lines[7:]))
    run = new_run(spark, "lines")
    load_with_quarantine(spark, str(tmp_path), "name string, age int, city string", run.name("good"), run.name("bad"), run.root)
    good = sorted(map(tuple, spark.table(run.name("good")).collect()))
    bad = sorted(map(tuple, spark.table(run.name("bad")).collect()))
    assert good == [("", 0, ""), ("ann", 5, "x"), ("ann", 5, "x"), ('b"o', 7, "")]
    assert bad == sorted([("a,b", "fields"), ("a,1,c,d", "fields"), ("a,٣,c", "age"), ("a, 1,c", "age"), ("a,99999999999,c", "age"),
                          ("a,,c", "age"), ("x", "fields"), ("x", "fields")])


def test_all_lines_on_one_side(spark, tmp_path):
    run = new_run(spark, "one_side")
    (tmp_path / "a.csv").write_text("a,1\n")
    load_with_quarantine(spark, str(tmp_path), "name string, age int", run.name("good"), run.name("bad"), run.root)
    assert spark.table(run.name("bad")).count() == 0 and spark.table(run.name("good")).count() == 1


def test_join_of_bucketed_tables_moves_no_rows(spark, sf01):
    plan = employees.salary_changes_in_buckets(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_only_nulls_are_filled(spark):
    rows = spark.createDataFrame([(None, float("nan"), None), (1, None, "a")], "n int, x double, t string")
    assert [tuple(map(str, r)) for r in fill_nulls(rows).collect()] == [("0", "nan", "None"), ("1", "0.0", "a")]
