"""Loading only the polls taken since the last run."""

import datetime

import pytest

from backbeat.plans import load
from backbeat.plans.polls import polls_at
from backbeat.sources.warehouse import Warehouse
from tests.fixtures import POLL_1, POLL_2, POLL_3, poll_rows, ts
from tests.helpers import assert_same_rows, spark_rows

TABLES = ["dim_artists", "dim_tracks", "bridge_track_artists", "fact_recently_played"]


def _polls(spark):
    """The third poll holds the oldest play; the second was taken at the first run's end."""
    return poll_rows(
        spark,
        [
            (1, "L1", "2024-01-02T06:00:00Z", POLL_1),
            (2, "L1", "2024-01-02T12:00:00Z", POLL_2),
            (3, "L1", "2024-01-02T12:00:00.000001Z", POLL_3),
            (4, "L2", "2024-01-03T00:00:00Z", []),
        ],
    )


def test_each_run_takes_what_came_since(spark, scratch):
    wh, polls = Warehouse(spark, scratch), _polls(spark)
    first = load.load_star_incremental(wh, polls, ts("2024-01-02T12:00:00Z")).plays
    assert sorted(r.play_id for r in first.collect()) == [1, 2, 3, 4, 5]
    again = load.load_star_incremental(wh, polls, ts("2024-01-02T12:00:00Z")).plays
    assert again.count() == 0
    rest = load.load_star_incremental(wh, polls).plays
    assert [(r.play_id, r.track_id) for r in rest.collect()] == [(6, "t2")]
    # the last poll had no plays, but the landing was read up to it
    assert load.load_star_incremental(wh, polls).plays.count() == 0
    assert [str(r[-1]) for r in sorted(spark_rows(wh.read("landing_marks")))] == [
        "2024-01-02 12:00:00",
        "2024-01-03 00:00:00",
    ]


def test_empty_landing_leaves_no_mark(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert load.load_star_incremental(wh, _polls(spark).limit(0)).plays.count() == 0
    assert wh.read("landing_marks").count() == 0


class Stop(Exception):
    pass


@pytest.mark.parametrize("table", ["quarantine", *TABLES])
def test_run_broken_off_is_made_up_for(spark, scratch, table):
    def stop(name):
        if name == table:
            raise Stop

    with pytest.raises(Stop):
        load.load_star_incremental(Warehouse(spark, scratch, stop), _polls(spark))
    wh = Warehouse(spark, scratch)
    assert wh.read("landing_marks").count() == 0
    load.load_star_incremental(wh, _polls(spark))
    assert sorted(r.play_id for r in wh.read("fact_recently_played").collect()) == [1, 2, 3, 4, 5, 6]
    assert wh.read("bridge_track_artists").count() == 4


def test_runs_add_up_to_one_full_load(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    polls = polls_at(spark, folder)
    full = Warehouse.restore(spark, folder, f"{scratch}/full", TABLES)
    expected = spark_rows(load.load_star_quarantine(full, polls).plays.select("listener_id", "played_at"))
    parts, found = Warehouse.restore(spark, folder, f"{scratch}/parts", TABLES), []
    for month in (4, 7, None):
        until = month and datetime.datetime(2024, month, 1, tzinfo=datetime.timezone.utc)
        found += spark_rows(load.load_star_incremental(parts, polls, until).plays.select("listener_id", "played_at"))
    assert len(expected) > 0
    assert_same_rows(found, expected)


def test_scan_skips_what_was_read(spark, data_dir):
    polls = load.polls_between(polls_at(spark, f"{data_dir}/sf0.001"), 1_700_000_000_000_000, 1_720_000_000_000_000)
    plan = polls._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(polled_at," in plan and "LessThanOrEqual(polled_at," in plan


def test_load_reads_the_landing_once(spark, scratch):
    """Rows of the polls are counted as they leave the scan."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    polls = _polls(spark)
    load.load_star_quarantine(Warehouse(spark, scratch), polls.mapInArrow(count, polls.schema))
    assert read.value == 4
    load.load_plays(Warehouse(spark, scratch), polls.mapInArrow(count, polls.schema))
    assert read.value == 8
