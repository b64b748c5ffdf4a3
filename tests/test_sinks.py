"""Rerun-safe writers: keyed appends and the registry upsert."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidewire.plans.models import upsert_registry
from tidewire.plans.monitoring import append_metrics_job
from tidewire.sources import schemas
from tidewire.sources.sinks import append_new_keys, read_days, read_latest_version, replace_table, write_version
from tests.conftest import sf_dir


def test_append_metrics_is_idempotent(spark, scratch):
    src = os.path.join(sf_dir("sf0.001"), "request_log.parquet")
    target = os.path.join(scratch, "metrics")
    log = spark.read.schema(schemas.REQUEST_LOG).parquet(src)
    ok = log.where("status = 200").count()
    # A stop part way: only some rows landed before the rerun.
    log.where("status = 200 AND id % 3 = 0").drop("status").write.parquet(target)
    first = append_metrics_job(spark, src, target)
    assert first.count() == ok and first.select("id").distinct().count() == ok
    again = append_metrics_job(spark, src, target)
    assert again.count() == ok


def test_registry_upsert_updates_matches_and_adds_new_pairs(spark):
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    reg = spark.createDataFrame(
        [(1, "ctr", "v1", 0.9, 0.3, ts, ts), (2, "lambdamart", "v1", None, 0.4, ts, ts)], schemas.MODEL_METADATA
    )
    upd = spark.createDataFrame([("ctr", "v1", 0.95, 0.31), ("ctr", "v2", 0.97, None)],
                                "model_name string, version string, accuracy double, ndcg_at_10 double")
    merged = upsert_registry(reg, upd, dt.datetime(2026, 11, 30, tzinfo=dt.timezone.utc))
    rows = {(r.model_name, r.version): r for r in merged.collect()}
    assert rows[("ctr", "v1")].accuracy == 0.95 and rows[("ctr", "v1")].ndcg_at_10 == 0.31
    assert rows[("lambdamart", "v1")].ndcg_at_10 == 0.4
    assert rows[("ctr", "v2")].id == 3 and rows[("ctr", "v2")].ndcg_at_10 is None
    again = upsert_registry(merged, upd, dt.datetime(2026, 11, 30, tzinfo=dt.timezone.utc))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert merged.where(F.col("id").isNull()).count() == 0


def test_null_keys_are_kept_once(spark, scratch):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (1, "c")], "id long, reason string")
    for _ in range(2):
        append_new_keys(spark, rows, os.path.join(scratch, "table"), ["id"])
        kept = spark.read.parquet(os.path.join(scratch, "table"))
        assert sorted(r.reason for r in kept.collect()) == ["a", "b", "c"]


def test_an_empty_version_replaces_a_full_one(spark, scratch):
    rows = spark.createDataFrame([(1,)], "id long")
    write_version(rows, f"{scratch}/t")
    write_version(rows.where("id > 1"), f"{scratch}/t")
    assert read_latest_version(spark, f"{scratch}/t", rows.schema).count() == 0


def test_an_ordinary_table_is_read_too(spark, scratch):
    rows = spark.createDataFrame([(1,)], "id long")
    rows.write.parquet(f"{scratch}/plain")
    assert read_latest_version(spark, f"{scratch}/plain", rows.schema).count() == 1


def test_a_replaced_table_is_all_that_readers_see(spark, scratch):
    path = f"{scratch}/t"
    replace_table(spark.range(100), path)
    replace_table(spark.read.parquet(path).where("id < 60"), path)  # reads the table that it replaces
    assert spark.read.parquet(path).count() == 60
    kept = [name for name in os.listdir(scratch) if ".replaced-" in name]
    assert len(kept) == 1 and spark.read.parquet(f"{scratch}/{kept[0]}").count() == 100
    # A run that stopped between the renames leaves no table; the next run puts one there.
    os.rename(path, f"{path}.replaced-by-a-stopped-run")
    replace_table(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7


def test_an_append_by_day_reads_the_days_of_its_rows(spark, scratch):
    schema, target = "id long, at timestamp", f"{scratch}/by-day"
    days = {day: dt.datetime(2026, 11, day, 12, tzinfo=dt.timezone.utc) for day in (1, 2, 3)}
    old = spark.createDataFrame([(1, days[1]), (2, days[2]), (None, None)], schema)
    new = spark.createDataFrame([(2, days[2]), (3, days[2]), (4, days[3]), (None, None)], schema)
    for rows in (old, new, new):
        append_new_keys(spark, rows, target, ["id"], time="at")
    stored = spark.read.parquet(target)
    assert sorted((r.day, r.id) for r in stored.collect() if r.id) == [("2026-11-01", 1), ("2026-11-02", 2), ("2026-11-02", 3), ("2026-11-03", 4)]
    assert stored.where("id IS NULL").count() == 1
    assert read_days(spark, target, old.schema, ["2026-11-02", "2026-12-31"]).count() == 2
    assert read_days(spark, target, old.schema, ["2026-12-31"]) is None
