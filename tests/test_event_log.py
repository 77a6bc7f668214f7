"""Tests for partition pruning and partition overwrite in the Parquet event log."""

import re

import pytest

from hostsieve.scale import joins
from hostsieve.sources.event_log import HOURLY, EventLog
from tests.compare import assert_rows_equal
from tests.helpers import at, get_executed_plan, frame, count_scanned_rows, settings

EVENTS_SCHEMA = "event_id BIGINT, client_id BIGINT, seen_at TIMESTAMP"


@pytest.fixture
def log(spark, tmp_path):
    return EventLog(
        spark, str(tmp_path / "log"), EVENTS_SCHEMA, "seen_at", "client_id", HOURLY
    )


def test_replayed_batch_overwrites_only_its_own_partitions(spark, log):
    first_batch = [(1, 1, at()), (2, 1, at(hours=1))]
    second_batch = [(3, 2, at()), (4, 2, at(hours=-9))]
    assert_rows_equal(log.read(), [])
    log.append(frame(spark, EVENTS_SCHEMA, []), "0")
    assert_rows_equal(log.read(), [])
    log.append(frame(spark, EVENTS_SCHEMA, first_batch), "007")
    log.append(frame(spark, EVENTS_SCHEMA, second_batch[:1]), "7")
    assert_rows_equal(
        log.append(frame(spark, EVENTS_SCHEMA, second_batch), "7"), second_batch
    )
    assert_rows_equal(log.read(), first_batch + second_batch)
    assert spark.read.parquet(log.path).columns[-2:] == ["period", "label"]
    periods = frame(spark, EVENTS_SCHEMA, second_batch).select(log.period_of("seen_at"))
    assert_rows_equal(log.read_periods(periods, without="7"), first_batch[:1])


def test_partition_pruning_keeps_rows_scanned_per_batch_constant(spark, log):
    scanned_row_counts = []
    for hour in range(24):
        rows = [(100 * hour + n, n, at(hours=hour, minutes=n)) for n in range(40)]
        batch = frame(spark, EVENTS_SCHEMA, [*rows, (-hour - 1, 0, at(hours=hour - 3))])
        existing_events = log.read_periods(
            batch.select(log.period_of("seen_at")), without=str(hour)
        )
        scanned_row_counts.append(count_scanned_rows(existing_events))
        log.append(batch, str(hour))
    assert scanned_row_counts == [0] * 3 + [40] * 21 and log.read().count() == 24 * 41
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        assert re.search(
            r"PartitionFilters: \[[^]]*period#\d+L IN",
            get_executed_plan(existing_events),
        )


def test_read_keys_reads_earlier_periods_only_for_requested_keys(
    spark, log, monkeypatch
):
    rows = [(10 * hour + n, n, at(hours=hour)) for hour in range(4) for n in range(3)]
    log.append(frame(spark, EVENTS_SCHEMA, rows), "first")
    expected = [row for row in rows if row[0] in (11, 21, 30, 31, 32)]
    key_periods = frame(spark, EVENTS_SCHEMA, expected).select(
        "client_id", log.period_of("seen_at")
    )
    assert_rows_equal(log.read_keys(key_periods, without="second"), expected)
    monkeypatch.setattr(joins, "PUSHED_KEYS", 0)
    assert_rows_equal(log.read_keys(key_periods, without="second"), expected)
