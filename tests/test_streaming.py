"""Streaming jobs on landed files made up here, of which several wait at once."""

import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from fundsift.sources.tables import DEAL_TEXT_COLUMNS
from fundsift.streaming import deals as streams


def land(folder, place, batch_id, deals):
    """A made-up landed file of (company, amount, date) lines."""
    rows = [dict(zip(DEAL_TEXT_COLUMNS, (c, "Fintech", "Pune", a, "Seed", "Vc", d, "India")), batch_id=batch_id, line_no=i) for i, (c, a, d) in enumerate(deals)]
    types = [("batch_id", pa.int64()), ("line_no", pa.int32()), *[(c, pa.string()) for c in DEAL_TEXT_COLUMNS]]
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(types)), f"{folder}/{place}.parquet")
    os.utime(f"{folder}/{place}.parquet", (1_600_000_000 + place, 1_600_000_000 + place))


def micro_batches(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def stores_changes(checkpoint):
    """Whether each part of the state is stored as its changes, not whole."""
    stored = [name for _, _, names in os.walk(f"{checkpoint}/state") for name in names if name.endswith((".changelog", ".zip"))]
    return bool(stored) and all(name.endswith(".changelog") for name in stored)


def test_waiting_files_are_taken_together_each_with_its_own_watermark(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land(landing, 1, 2, [("Acme", "100", "2021-06-15"), ("Bolt", "200", "2020-01-05")])
    land(landing, 2, 1, [("acme", "$100", "2021-06-15"), ("Calm", "50", "2021-01-10"), ("Dune", "10", "2021-07-01")])
    streams.run_monthly_deals(spark, landing, out, checkpoint)
    assert micro_batches(checkpoint) == 1
    land(landing, 3, 3, [("Calm", "50", "2021-01-10"), ("Echo", "5", "2021-04-01")])
    streams.run_monthly_deals(spark, landing, out, checkpoint)
    assert sorted(tuple(r) for r in streams.read_monthly_deals(spark, out).collect()) == [
        (date(2020, 1, 1), 1, 200.0, 0), (date(2021, 1, 1), 0, 0.0, 1), (date(2021, 4, 1), 0, 0.0, 1),
        (date(2021, 6, 1), 1, 100.0, 0), (date(2021, 7, 1), 1, 10.0, 0),
    ]


def test_waiting_files_are_scored_together_but_each_by_itself(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for place in (1, 2, 3):
        land(landing, place, place, [("Acme", "100", "2021-06-15")] * place)
    streams.run_file_quality(spark, landing, out, checkpoint)
    scores = spark.read.parquet(out).select("batch_id", "lines", "duplicates").collect()
    assert micro_batches(checkpoint) == 1 and sorted(tuple(r) for r in scores) == [(1, 1, 0), (2, 2, 1), (3, 3, 2)]


def test_waiting_files_bring_each_new_deal_once(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land(landing, 1, 1, [("Acme", "100", "2021-06-15")])
    land(landing, 2, 2, [("acme", "$100", "2021-06-15"), ("Bolt", "5", None)])
    streams.ingest_deals(spark, landing, out, checkpoint)
    found = streams.read_ingested(spark, out).select("company_name", "funding_amount").collect()
    assert micro_batches(checkpoint) == 1 and sorted(tuple(r) for r in found) == [("Acme", 100.0), ("Bolt", 5.0)]


def test_waiting_files_are_added_to_the_totals_together(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land(landing, 1, 1, [("Acme", "100", "2021-06-15")])
    land(landing, 2, 2, [("acme", "$100", "2021-06-15"), ("Bolt", "5", None)])
    streams.run_sector_totals(spark, landing, out, checkpoint)
    assert micro_batches(checkpoint) == 1 and [tuple(r) for r in streams.read_sector_totals(spark, out).collect()] == [("Fintech", 2, 105.0, 52.5)]


def test_ingesting_stores_what_changed_in_the_state(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land(landing, 1, 1, [("Acme", "100", "2021-06-15")])
    streams.ingest_deals(spark, landing, out, checkpoint)
    assert stores_changes(checkpoint) and streams.read_ingested(spark, out).count() == 1


def test_monthly_deals_store_what_changed_in_the_state(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land(landing, 1, 1, [("Acme", "100", "2021-06-15")])
    streams.run_monthly_deals(spark, landing, out, checkpoint)
    assert stores_changes(checkpoint) and streams.read_monthly_deals(spark, out).count() == 1


def test_sector_totals_store_what_changed_in_the_state(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land(landing, 1, 1, [("Acme", "100", "2021-06-15")])
    streams.run_sector_totals(spark, landing, out, checkpoint)
    assert stores_changes(checkpoint) and streams.read_sector_totals(spark, out).count() == 1


def parts_of_state(spark, tmp_path, run):
    """Into how many parts a job splits its state in a session with many shuffle partitions."""
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    land(landing, 1, 1, [("Acme", "100", "2021-06-15")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        run(spark, landing, out, checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    return len([name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()])


def test_monthly_deals_split_their_state_by_cores(spark, tmp_path):
    assert parts_of_state(spark, tmp_path, streams.run_monthly_deals) == 2 * spark.sparkContext.defaultParallelism


def test_sector_totals_split_their_state_by_cores(spark, tmp_path):
    assert parts_of_state(spark, tmp_path, streams.run_sector_totals) == 2 * spark.sparkContext.defaultParallelism
