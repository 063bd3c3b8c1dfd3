"""How much of the landed lines one task reads."""

from fundsift.sources import tables

SETTING = "spark.sql.files.maxPartitionBytes"


def test_tasks_read_few_bytes_of_landed_lines(spark, small_dir):
    session = spark.newSession()
    tables.deal_rows(session, small_dir)
    assert session.conf.get(SETTING) == "16m"


def test_a_session_keeps_its_own_number_of_bytes(spark, small_dir):
    session = spark.newSession()
    session.conf.set(SETTING, "32m")
    tables.deal_rows(session, small_dir)
    assert session.conf.get(SETTING) == "32m"
