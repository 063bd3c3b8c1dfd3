"""How often jobs shuffle all their rows, read from Spark's plans."""

import pytest

from fundsift.operators import lifelike, quality
from fundsift.operators.cleaning import CLEAN_SCHEMA
from fundsift.plans import merge

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def plan_of(spark, capsys):
    """Gives the plan that Spark makes for tables too large to broadcast by themselves."""
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)

    def explained(frame):
        capsys.readouterr()
        frame.explain()
        return capsys.readouterr().out

    yield explained
    for name, value in before.items():
        spark.conf.set(name, value)


def test_invented_deals_are_shuffled_once(spark, plan_of):
    deals = spark.range(20).selectExpr(
        "concat('Co ', id) company_name", "'Fintech' sector", "'Pune' city", "id + 1.0D funding_amount", "'Seed' round",
        "'Vc' investor", "DATE'2021-01-01' date", "'India' country", "2021 year",
    )
    made = lifelike.lifelike_deals(deals, 30)
    assert made.count() == 30 and plan_of(made).count("hashpartitioning(place") == 1


def test_copies_are_sought_among_rows_of_equal_hash(spark):
    row = "Acme", 1.0, None
    found = quality.duplicate_rows(spark.createDataFrame([row, row, row, ("Acme", 2.0, None)], "name string, amount double, city string"))
    assert found.first().duplicates == 2
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_new_deals_are_found_without_a_join(spark, plan_of):
    deal = lambda name, amount: (name, None, None, amount, "Seed", None, None, None, None)
    offered = spark.createDataFrame([deal("Acme", 1.0), deal("Acme", 2.0), deal(None, 1.0)], CLEAN_SCHEMA)
    stored = spark.createDataFrame([deal("Acme", 1.0), deal(None, 1.0), deal("Other", 1.0)], CLEAN_SCHEMA)
    new = merge.not_stored(offered, stored)
    assert [tuple(row) for row in new.collect()] == [deal("Acme", 2.0)]
    assert "Join" not in plan_of(new)
