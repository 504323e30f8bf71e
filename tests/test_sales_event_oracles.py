"""Purchase, sales, run-event, feedback, tracker and sensor queries against DuckDB statements of what they return."""

import os

import pytest

from cairn.plans import climbs, customers, feedback, purchases, runs, sales, sensors
from cairn.plans import climbs_sql, customers_sql, feedback_sql, purchases_sql, runs_sql, sales_sql, sensors_sql
from tests.compare import as_bag, duck, rows_of_duck, rows_of_spark

CASES = {
    **{n: (getattr(customers, f"{n}_job"), customers_sql.ORACLES[n]) for n in customers_sql.ORACLES},
    **{n: (getattr(climbs, f"{n}_job"), climbs_sql.ORACLES[n]) for n in climbs_sql.ORACLES},
    **{n: (getattr(purchases, f"{n}_job"), purchases_sql.ORACLES[n]) for n in purchases_sql.ORACLES},
    **{n: (getattr(runs, f"{n}_job"), runs_sql.ORACLES[n]) for n in runs_sql.ORACLES},
    **{n: (getattr(feedback, f"{n}_job"), feedback_sql.ORACLES[n]) for n in feedback_sql.ORACLES},
    **{n: (getattr(sales, f"{n}_job"), sales_sql.ORACLES[n]) for n in sales_sql.ORACLES},
    **{n: (getattr(sensors, f"{n}_job"), sensors_sql.ORACLES[n]) for n in sensors_sql.ORACLES},
}
ORDERED = {"top_stores", "top_climber_share"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    job, sql = CASES[name]
    rows = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert (rows if name in ORDERED else as_bag(rows)) == (want if name in ORDERED else as_bag(want))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_climber_estimates_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = dict(purchases.approx_daily_climbers_job(spark, tables).collect())
    exact = dict(duck(tables).execute(purchases_sql.EXACT_DAILY_CLIMBERS).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
