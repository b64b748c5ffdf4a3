"""Jobs that write tables: what they store, and that a second run adds nothing."""

from tidewire.plans import log_reports, monitoring, requests
from tidewire.sources import schemas
from tidewire.sources.sinks import read_latest_version
from tidewire.sources.tables import read_table, table_path
from tests.compare import rows_of
from tests.conftest import sf_dir

BASE = sf_dir("sf0.001")


def test_feedback_is_parted_into_two_tables(spark, scratch):
    for _ in range(2):
        stored = monitoring.ingest_feedback_job(spark, table_path(BASE, "user_feedback"), f"{scratch}/valid", f"{scratch}/rejected")
        assert stored.count() == read_table(spark, BASE, "user_feedback").count()
    assert spark.read.parquet(f"{scratch}/valid").where("reject_reason IS NOT NULL").count() == 0
    assert spark.read.parquet(f"{scratch}/rejected").where("reject_reason IS NULL").count() == 0


def test_rejected_requests_go_to_quarantine_once(spark, scratch):
    for _ in range(2):
        checked = requests.validate_requests_job(spark, table_path(BASE, "rank_requests"), f"{scratch}/rejected")
        rejected = checked.where("reject_reason IS NOT NULL").select("request_id", "reject_reason").distinct()
        assert rows_of(spark.read.parquet(f"{scratch}/rejected").select("request_id", "reject_reason")) == rows_of(rejected)


def test_log_lines_are_kept_or_set_aside(spark, scratch):
    lines = read_table(spark, BASE, "behaviors")
    for _ in range(2):
        failing = log_reports.quarantine_bad_lines_job(spark, table_path(BASE, "behaviors"), f"{scratch}/lines", f"{scratch}/failing")
        usable = read_latest_version(spark, f"{scratch}/lines", schemas.BEHAVIORS)
        assert usable.count() + failing.count() == lines.count()
        assert usable.exceptAll(lines).count() == 0
