"""Tests for streaming jobs with late, duplicate and revised records, restarts, and batch replays."""

import re
import shutil
from math import inf

import pytest
from pyspark.errors import StreamingQueryException

from aidloom.errors import DataCheckError
from aidloom.streaming import aid, disasters, ratings
from aidloom.streaming.feeds import read_source_stream
from tests.support import assert_rows, at, dictionary, source

ENTRIES = [{"name": "Arland", "name_words": ["arland"], "gwn": 1, "iso3c": "ARL"}]


class LandingFolder:
    """A landing folder for one source."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.name = name
        self.folder = folder / name
        self.folder.mkdir()

    def land(self, *rows):
        source(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            str(self.folder)
        )

    def stream(self):
        return read_source_stream(self.spark, self.folder, self.name, files_per_batch=1)


@pytest.fixture
def feed(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", "2")
    return lambda name: LandingFolder(spark, tmp_path, name)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def delete_last_commit(output_dir):
    """Simulate a crash between the sink write and the checkpoint commit, so Spark replays the last batch."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_report(activity_id, timestamp, amount=1.0, **overrides):
    base = {
        "year": 2000,
        "category": 10,
        "bi_multi": 1,
        "de_recipientcode": "ARL",
        "recipient_name": "Arland",
    }
    return (
        base
        | {
            "activity_id": activity_id,
            "reported_at": at(timestamp),
            "usd_commitment_defl": amount,
        }
        | overrides
    )


def disaster(dis_no, timestamp="2000-01-01", **overrides):
    return {
        "dis_no": dis_no,
        "iso": "ARL",
        "disaster_group": "Natural",
        "entered_at": at(timestamp),
    } | overrides


def test_each_report_is_stored_exactly_once(feed, out):
    reports = feed("aid_activities")
    reports.land(
        make_report(1, "2020-01-01"),
        make_report(1, "2020-01-01"),
        make_report(2, "2020-01-01", category=21),
    )
    aid.fact_table(reports.stream(), out).catch_up()
    reports.land(make_report(1, "2020-01-01"), make_report(1, "1980-01-01", 2.0))
    aid.fact_table(reports.stream(), out).catch_up()
    delete_last_commit(out)
    stored = aid.fact_table(reports.stream(), out).catch_up()
    assert_rows(stored.select("activity_id", "commitment"), [(1, 1e6), (1, 2e6)])


def test_running_totals_are_idempotent_on_batch_replay(spark, feed, out):
    reports = feed("aid_activities")
    lookup = dictionary(spark, ENTRIES, ("iso3c_to_gwn", "OLD", "1"))

    def catch_up():
        return aid.running_totals(reports.stream(), lookup, out).catch_up()

    assert catch_up().count() == 0
    unmatched_report = make_report(
        2, "2001-01-01", None, de_recipientcode="?", year=None
    )
    reports.land(make_report(1, "2001-01-01", sector_code=151), unmatched_report)
    reports.land(make_report(3, "2001-01-01", 2.0, de_recipientcode="OLD", aid_t="B01"))
    catch_up()
    delete_last_commit(out)
    assert_rows(
        catch_up(), [(1, 2000, 2, 3e6, 1e6, 2e6), (None, None, 1, 0.0, 0.0, 0.0)]
    )


@pytest.mark.parametrize("stop_between_tables", [False, True])
def test_revisions_retract_previous_amount(feed, out, stop_between_tables):
    reports = feed("aid_activities")
    reports.land(
        make_report(1, "2002-01-01", 1e9, year=1990),
        make_report(2, "2002-01-01", inf),
        make_report(3, "2002-01-01", 4.0),
        make_report(4, "2002-01-01", 8.0, initial_report=5),
    )
    assert_rows(
        aid.revised_totals(reports.stream(), out).catch_up(),
        [("ARL", 1990, 1, 1e15), ("ARL", 2000, 2, inf)],
    )
    reports.land(
        make_report(1, "2003-01-01", 1.0, year=None),
        make_report(2, "2003-01-01", 2.0, initial_report=9),
        make_report(3, "2001-01-01", 99.0),
        make_report(4, "2003-01-01", 8.0),
    )
    aid.revised_totals(reports.stream(), out).catch_up()
    delete_last_commit(out)
    if stop_between_tables:
        max((out / "activities" / "_versions").glob("[0-9]*.json")).unlink()
    reports.land(make_report(4, "2004-01-01", 16.0))
    assert_rows(
        aid.revised_totals(reports.stream(), out).catch_up(),
        [("ARL", None, 1, 1e6), ("ARL", 2000, 2, 20e6)],
    )


def test_large_amounts_do_not_overflow_and_retract_without_rounding_error(feed, out):
    reports = feed("aid_activities")
    reports.land(
        make_report(1, "2002-01-01", 1e19),
        make_report(2, "2002-01-01", -3e290),
        make_report(3, "2002-01-01", 0.25),
    )
    totals = [aid.revised_totals(reports.stream(), out).catch_up().first().total_oda]
    for activity_id in (2, 1):
        reports.land(make_report(activity_id, "2003-01-01", None))
        totals.append(
            aid.revised_totals(reports.stream(), out).catch_up().first().total_oda
        )
    assert totals == [-3e290 * 1e6, 1e19 * 1e6, 250_000]


@pytest.mark.parametrize(
    "column", ["bi_multi", "activity_id", "reported_at", "aid_t", "usd_commitment_defl"]
)
def test_stream_fails_if_file_is_missing_required_column(spark, feed, out, column):
    reports = feed("aid_activities")
    source(spark, "aid_activities", [make_report(1, "2020-01-01")]).drop(
        column
    ).write.parquet(str(reports.folder / "new"))
    with pytest.raises(StreamingQueryException, match=f"has no column {column}"):
        aid.fact_table(reports.stream(), out).catch_up()


def test_stream_filters_are_pushed_down_to_scan(feed, out, configure):
    configure("spark.sql.maxMetadataStringLength", "5000")
    reports = feed("aid_activities")
    reports.land(make_report(1, "2020-01-01"))
    query = aid.fact_table(reports.stream(), out).start("0 seconds")
    query.processAllAvailable()
    plan = query._jsq.explainInternal(False)
    query.stop()
    assert re.search(
        r"PushedFilters: [^\]]*EqualTo\(category,10\), EqualTo\(bi_multi,1\)", plan
    )


@pytest.mark.parametrize("job", [aid.fact_table, aid.weekly_reporting])
def test_resume_fails_if_checkpoint_is_missing(feed, out, tmp_path, job):
    reports = feed("aid_activities")
    reports.land(make_report(1, "2020-01-01"))
    job(reports.stream(), out).catch_up()
    without_checkpoint = shutil.copytree(
        out, tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(DataCheckError, match="was begun with query"):
        job(reports.stream(), without_checkpoint).catch_up()


def test_salt_count_is_fixed_by_shuffle_partitions_of_first_run(feed, out, configure):
    streams = feed("disasters").stream(), feed("aid_activities").stream()
    for partitions in ("300", "2"):
        configure("spark.sql.shuffle.partitions", partitions)
        disasters.relief_matches(*streams, out)
    with pytest.raises(
        DataCheckError, match="begun with salts 11 and cannot go on with 4"
    ):
        disasters.relief_matches(*streams, out, salts=4)


def test_late_reports_are_counted_in_their_event_time_week(feed, out):
    reports = feed("aid_activities")
    reports.land(make_report(1, "2024-03-07"), make_report(2, "2001-01-04", year=None))
    aid.weekly_reporting(reports.stream(), out).catch_up()
    delete_last_commit(out)
    reports.land(
        make_report(3, "2024-03-13 23:59:59.999999", year=2023),
        make_report(4, "2001-01-05", initial_report=2),
    )
    weekly_counts = aid.weekly_reporting(reports.stream(), out).catch_up()
    assert_rows(
        weekly_counts,
        [(None, at("2024-03-07"), 2, 0, 1), (None, at("2001-01-04"), 2, 1, 0)],
    )


def test_running_stream_ingests_new_files_and_preserves_session_config(
    spark, feed, out
):
    reports = feed("aid_activities")
    original_conf = spark.conf.getAll
    job = aid.weekly_reporting(reports.stream(), out)
    query = job.start("1 second", state_partitions=1)
    try:
        reports.land(make_report(1, "2001-01-04"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [(None, at("2001-01-04"), 1, 0, 0)])
    assert spark.conf.getAll == original_conf


def test_late_record_can_trigger_alert(feed, out):
    records = feed("disasters")
    records.land(
        *(disaster(f"2003-{i}", total_deaths=1.0) for i in (1, 2, 3, 4, 4)),
        disaster("XXXX-1"),
    )
    assert disasters.frequency_alerts(records.stream(), out).catch_up().count() == 0
    records.land(disaster("2003-1", total_deaths=1.0), disaster("2000-1", "2020-01-01"))
    alerts = disasters.frequency_alerts(records.stream(), out).catch_up()
    assert_rows(alerts, [("ARL", 2003, 5, 4.0), ("ARL", 2004, 5, 4.0)])


@pytest.mark.parametrize("salts", [1, 3])
def test_relief_join_matches_regardless_of_arrival_order(feed, out, salts):
    records = feed("disasters")
    reports = feed("aid_activities")
    timestamps = [
        "2021-03-01 11:59",
        "2021-03-01 12:00",
        "2021-04-01 12:00",
        "2022-03-01 12:00",
        "2022-03-01 12:01",
    ]
    relief = [
        make_report(i, timestamp, sector_code=720)
        for i, timestamp in enumerate(timestamps)
    ]
    records.land(disaster("early", "2021-03-01 12:00"))
    reports.land(*relief[:3], make_report(8, timestamps[1], sector_code=910))
    disasters.relief_matches(
        records.stream(), reports.stream(), out, salts=salts
    ).catch_up()
    records.land(
        disaster("early", "2021-03-01 12:00"),
        disaster("late", "2020-03-01 12:00"),
        disaster("x", iso=None),
    )
    reports.land(*relief[2:])
    matches = disasters.relief_matches(
        records.stream(), reports.stream(), out
    ).catch_up()
    expected = [
        ("early", 1, 0),
        ("early", 2, 31),
        ("early", 3, 365),
        ("late", 0, 364),
        ("late", 1, 365),
    ]
    assert_rows(matches.select("dis_no", "activity_id", "days_after"), expected)


def test_only_newer_valid_rating_replaces_stored_rating(spark, feed, out):
    def make_page(file_id, day, *levels):
        # Synthetic markup for this test.
        rows = "".join(
            f"<tr><td>Arland<td>{level}<td>{file_id}/100" for level in levels
        )
        table = f"<table><tr><th>Country<th>Current rating<th>Score{rows}</table>"
        body = (
            f"<div id=countries-list-container><div></div><div>{table}</div></div>"
            if levels
            else None
        )
        return {
            "file_id": file_id,
            "file_path": "ratings/a.html",
            "fetched_at": at(day),
            "body": body,
        }

    files = feed("stored_files")
    lookup = dictionary(spark, ENTRIES)
    files.land(make_page(2, "2022-01-01", "?", "Open", "Closed"))
    ratings.latest_ratings(files.stream(), lookup, out).catch_up()
    files.land(
        make_page(1, "2022-01-01", "Closed"),
        make_page(3, "2021-01-01", "Closed"),
        make_page(4, "2023-01-01", "?"),
    )
    files.land(make_page(5, "2024-01-01"))
    latest = ratings.latest_ratings(files.stream(), lookup, out).catch_up()
    assert_rows(latest, [("ARL", at("2022-01-01"), "Open", 5, 2.0)])
