"""Tests for each scoring service mode, including clock skew and an idle source."""

import time
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import timedelta
from itertools import count
from math import sqrt

import pytest

from tests.odd_fleet import START
from tests.support import leaves, run_sql
from wearwatch.plans.live import stream_watermark_windows
from wearwatch.sources.versions import VersionStore


def at_second(seconds: float):
    return START + timedelta(seconds=seconds)


def make_periodic_readings(machine: str, ticks: Iterable[int]) -> list[tuple]:
    return [(machine, tick, 5 * tick) for tick in ticks]


def wait_until(query, condition: Callable[[], object]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert query.isActive and time.monotonic() < deadline, query.exception()
        time.sleep(0.5)


def test_late_records_are_quarantined(spark, odd_dir, tmp_path):
    stream_watermark_windows(spark, odd_dir, quarantine=str(tmp_path))
    records = run_sql(odd_dir, "message_decode").to_pandas()
    is_late = records.received_at >= records.instant.dt.floor("4s") + timedelta(
        seconds=34
    )
    quarantined_rows = (
        VersionStore(spark, str(tmp_path)).read_all().where("reason = 'late'").collect()
    )
    assert (
        Counter(row.msg_offset for row in quarantined_rows)
        == Counter(records.msg_offset[is_late])
        != Counter()
    )
