"""Plan checks: no row-at-a-time Python UDF, no Cartesian product, and
scans read only the columns a job uses."""

import pytest

from test_oracles import PAIRS
from tessera.plans import contacts, enrolments, essays, fares, history, songs, university


@pytest.fixture(autouse=True)
def whole_plans(monkeypatch):
    """Jobs return what they are about to write instead of rows read back, so plans reach the scans."""
    for module in (contacts, enrolments, essays, fares, history, songs, university):
        for name in {"written", "cut_lineage"} & set(vars(module)):
            monkeypatch.setattr(module, name, lambda df, *_: df)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


# Jobs whose output is all pairs of a bounded slice by definition.
ALL_PAIRS = {"red_blue_distances"}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_no_python_rows_or_cartesian(spark, sf001, name):
    plan = _plan(PAIRS[name][0](spark, sf001))
    assert "BatchEvalPython" not in plan
    if name not in ALL_PAIRS:
        assert "CartesianProduct" not in plan


def test_entity_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(history.entity_mention_report(spark, sf001))
    assert "ReadSchema: struct<description:string,category1:string,category2:string>" in plan
    assert "IsNotNull(description)" in plan


def test_fare_comparison_one_shuffle(spark, sf001):
    plan = _plan(fares.fare_comparison(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_keyed_changes_reduce_before_shuffle(spark, sf001):
    plan = _plan(enrolments.takes_upsert(spark, sf001))
    assert "partial_max_by" in plan
    plan = _plan(university.foreign_key_violations(spark, sf001))
    assert "partial_count" in plan
