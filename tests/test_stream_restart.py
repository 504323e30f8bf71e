"""Streams whose write fails between two of its steps give the full result after a restart."""

import datetime as dt

import pytest

from cairn.plans.lake import PURCHASE_SCHEMAS
from cairn.session import fresh_dir
from cairn.streaming import jobs


def purchase(number, day):
    return (f"{number:016x}", dt.datetime(2025, 3, day, 12), "CL1", "P-1", 1, 2.0)


@pytest.fixture
def fail_once(monkeypatch):
    """Makes the next batch stop after its new rows are stored, before anything is derived from them."""
    store = jobs.add_new_rows

    def arm():
        def stop_after_storing(*args):
            store(*args)
            monkeypatch.setattr(jobs, "add_new_rows", store)
            raise RuntimeError("stopped for this test")

        monkeypatch.setattr(jobs, "add_new_rows", stop_after_storing)

    return arm


def test_daily_counts_survive_a_failed_write(spark, fail_once):
    landing, store = fresh_dir(spark, "landing"), fresh_dir(spark, "counts")

    def arrive(*rows):
        spark.createDataFrame(rows, PURCHASE_SCHEMAS["web"]).coalesce(1).write.mode("append").parquet(landing)

    def counts():
        got = jobs.stream_daily_purchase_counts(spark, {"web": landing}, store)
        return {r.day.day: r.purchases for r in got.collect()}

    arrive(purchase(1, 1), purchase(2, 2))
    assert counts() == {1: 1, 2: 1}
    arrive(purchase(2, 2), purchase(3, 2), purchase(4, 3))
    fail_once()
    with pytest.raises(Exception, match="stopped for this test"):
        counts()
    assert counts() == {1: 1, 2: 2, 3: 1}


def test_run_labels_survive_a_failed_write(spark, fail_once):
    landing, store = fresh_dir(spark, "landing"), fresh_dir(spark, "labels")

    def arrive(event_id, day, kind):
        row = (event_id, dt.datetime(2025, 3, day, 12), kind, '{"data": {"flow": "metrics"}}')
        spark.createDataFrame([row], jobs.FLOW_RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def labels():
        return {r.event_id: r.transition for r in jobs.stream_run_status_transitions(spark, landing, store).collect()}

    arrive(1, 1, "FlowRunSuccess")
    arrive(2, 2, "FlowRunError")
    assert labels()[2] == "newly_failing"
    arrive(3, 3, "FlowRunError")
    fail_once()
    with pytest.raises(Exception, match="stopped for this test"):
        labels()
    got = labels()
    assert (got[2], got[3]) == ("newly_failing", "still_failing") and len(got) == 3


def test_a_late_run_rewrites_its_day_and_the_next_one_only(spark):
    landing, store = fresh_dir(spark, "landing"), fresh_dir(spark, "labels")

    def arrive(*runs):
        rows = [(event_id, dt.datetime(2025, 3, day, 12), kind, f'{{"data": {{"flow": "{flow}"}}}}')
                for event_id, day, flow, kind in runs]
        spark.createDataFrame(rows, jobs.FLOW_RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        labels = {r.event_id: r.transition for r in jobs.stream_run_status_transitions(spark, landing, store).collect()}
        files = {}
        for file in spark.read.parquet(f"{store}/labels").inputFiles():
            files.setdefault(int(file.split("day=2025-03-")[1][:2]), set()).add(file)
        return labels, files

    good, bad = "FlowRunSuccess", "FlowRunError"
    before, old = arrive((1, 1, "a", good), (2, 4, "a", good), (3, 6, "a", good), (4, 3, "b", bad), (5, 4, "b", bad), (6, 7, "b", good))
    after, new = arrive((7, 2, "a", bad))
    assert (before[2], after[2], after[7]) == ("still_ok", "recovered", "newly_failing")
    assert {k: v for k, v in after.items() if k not in (2, 7)} == {k: v for k, v in before.items() if k != 2}
    assert {day for day in new if new[day] != old.get(day)} == {2, 4}
