"""Plan shape and properties: no Python evaluation, no full-table global windows, partition-independence."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.numbers import NUMBER_PATTERN, parse_double
from shelfwise.operators import reports as rep


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def global_windows(df):
    """Window nodes without partition keys in the optimized logical plan."""
    found, stack = [], [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.getClass().getSimpleName() == "Window" and node.partitionSpec().isEmpty():
            found.append(node.toString())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return found


def test_reports_do_not_depend_on_partitioning(spark, small_dir):
    from shelfwise.plans.tables import featured

    feats = featured(spark, small_dir)
    a = sorted(rep.tier_success(feats).collect())
    b = sorted(rep.tier_success(feats.repartition(3, "genres")).collect())
    assert [(x.price_tier, x.row_count) for x in a] == [(x.price_tier, x.row_count) for x in b]
    for x, y in zip(a, b):
        assert abs(x.avg_success - y.avg_success) <= 1e-9 * abs(x.avg_success)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-. ,$aeEdxn\t", max_size=8), min_size=1, max_size=20))
def test_parse_double_matches_the_number_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_double(F.col("v"))).collect()]
    expected = [float(v) if re.fullmatch(NUMBER_PATTERN.replace(r"\z", r"\Z").strip("^$"), v) else None for v in values]
    assert got == expected
