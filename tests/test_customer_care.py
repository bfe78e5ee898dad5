"""Recovered subscriber numbers, runs of poor sessions and expected poor sessions per cell."""

from itertools import count

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from xdrlens.operators.recovery import recover_numbers
from xdrlens.operators.streaks import longest_runs
from xdrlens.plans import customer_care, reference_sql, sessions

JOBS = [
    (sessions.recover_subscriber_numbers, reference_sql.RECOVERED_NUMBERS_SQL, "session_id"),
    (customer_care.poor_session_streaks, reference_sql.POOR_SESSION_STREAKS_SQL, "msisdn"),
    (customer_care.location_experience_gap, reference_sql.LOCATION_EXPERIENCE_GAP_SQL, "last_location"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql", "key"), JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, data_root, scale, job, sql, key):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck_for(folder).sql(sql).df(), key)


@pytest.fixture()
def keep(spark, tmp_path):
    """Stores each table in a folder of its own and reads it back."""
    places = count()

    def run(table, name):
        place = f"{tmp_path}/{name}-{next(places)}"
        table.write.parquet(place)
        return spark.read.parquet(place)

    return run


def test_numbers_are_recovered_once_and_given_ones_stay(spark, keep):
    # Made-up SIMs: one number, one number in two spellings, none, and a busy SIM whose rows are dealt out.
    rows = [(1, "a", "07"), (2, "a", None), (3, "b", "7"), (4, "b", "07"), (5, "b", None), (6, "c", None), (7, None, None), (8, None, ""), (9, "d", ""), (10, "d", None)]
    rows += [(100 + i, "a", None) for i in range(300)]
    once = recover_numbers(spark.createDataFrame(rows, "session_id long, imsi string, msisdn string"), keep)
    got = {r.session_id: (r.msisdn, r.status) for r in once.collect()}
    assert len(got) == len(rows) and all(got[100 + i] == ("07", "recovered") for i in range(300))
    assert [got[i] for i in range(1, 11)] == [
        ("07", "given"), ("07", "recovered"), ("7", "given"), ("07", "given"), (None, "ambiguous"),
        (None, "unknown"), (None, "unknown"), ("", "given"), ("", "given"), ("", "recovered"),
    ]
    assert recover_numbers(once, keep).where("status = 'recovered'").count() == 0


def test_a_run_goes_on_from_block_to_block(spark, keep):
    marks = [True] * 3 + [False] + [True] * 400 + [False] * 2 + [True] * 400 + [False, True]
    rows = [("busy", i, m) for i, m in enumerate(marks)] + [("good", 5, False), ("late", 1, False), ("late", 2, True)]
    frame = spark.createDataFrame(rows, "k string, at long, bad boolean").repartition(5)

    got = {r.k: tuple(r)[1:] for r in longest_runs(frame, "k", ["at"], "bad", keep).collect()}
    assert got == {"busy": (len(marks), 1, 400, 4, 403), "good": (1, 0, 0, None, None), "late": (2, 1, 1, 2, 2)}
