"""Plan shapes that matter at scale: pruned scans and pruned partitions."""

from backbeat.operators.normalize import flatten_items
from backbeat.plans import polls, reports
from backbeat.plans.load import candidate_plays
from backbeat.plans.polls import polls_at
from backbeat.sources import tables
from backbeat.sources.warehouse import Warehouse
from backbeat.operators.keys import insert_if_absent


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_key_lookup_prunes_fact_partitions(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    wh = Warehouse.restore(spark, folder, scratch, ["fact_recently_played"])
    candidates = candidate_plays(flatten_items(polls_at(spark, folder)))
    stored = wh.read_for("fact_recently_played", candidates)
    plan = _plan(insert_if_absent(candidates, stored, ["listener_id", "played_at"]))
    assert "dynamicpruningexpression" in plan
    # loads stage their candidates first
    staged = wh.stage("candidates", candidates, "test")
    plan = _plan(insert_if_absent(staged, wh.read_for("fact_recently_played", staged), ["listener_id", "played_at"]))
    assert "dynamicpruningexpression" in plan


def test_report_scans_read_only_needed_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    plan = _plan(reports.run_top_artists(spark, folder))
    assert "ReadSchema: struct<artist:string>" in plan
    plan = _plan(reports.run_hourly_playback_totals(spark, folder))
    assert "ReadSchema: struct<played_at:timestamp>" in plan


def test_scans_of_polls_read_only_needed_nested_fields(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for runner, fields in (
        (tables.run_scan_play_payloads, "struct<played_at:string>"),
        (polls.run_explode_artists, "struct<track:struct<artists:array<struct<id:string,name:string>>>>"),
        (polls.run_track_artist_links, "struct<track:struct<id:string,artists:array<struct<id:string,name:string>>>>"),
        (polls.run_normalize_plays, "struct<played_at:string,track:struct<id:string>>"),
    ):
        plan = runner(spark, folder)._jdf.queryExecution().explainString(_formatted(spark))
        assert f"items:array<{fields}>" in plan


def _formatted(spark):
    return spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")


def test_spread_only_reshuffles_small_scans(spark, data_dir):
    from backbeat.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    small = spark.read.parquet(f"{data_dir}/sf0.001/play_polls.parquet").coalesce(1)
    assert spread(small).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores + 3)
    assert spread(wide).rdd.getNumPartitions() == cores + 3


def test_repairing_repeated_plays_is_idempotent(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from backbeat.plans.reports import dedupe_fact, repeated_plays_audit

    wh = Warehouse.restore(spark, f"{data_dir}/odd", scratch, ["fact_recently_played"])
    before = wh.read("fact_recently_played")
    repeats = repeated_plays_audit(before).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    total = before.count()
    wh.replace("fact_recently_played", dedupe_fact(wh.read("fact_recently_played")))
    once = sorted(map(tuple, wh.read("fact_recently_played").collect()))
    assert len(once) == total - repeats
    assert repeated_plays_audit(wh.read("fact_recently_played")).count() == 0
    wh.replace("fact_recently_played", dedupe_fact(wh.read("fact_recently_played")))
    assert sorted(map(tuple, wh.read("fact_recently_played").collect())) == once
