"""Tests for streaming jobs with late data, restarts and replayed batches. All feeds are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from caseline.sources.landing import Landing
from caseline.streaming.forecasts import ForecastStream
from tests.support.builders import (
    write_table,
)
from tests.support.compare import assert_same_rows, collect_rows

D1 = date(2020, 3, 1)
D2 = date(2020, 3, 2)
D9 = date(2020, 3, 9)
NOON = datetime(2020, 3, 8, 12)
EVENING = datetime(2020, 3, 8, 20)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write input rows and run a job on them. With ``crash``, fail just before the commit, then restart."""
    part_numbers = iter(range(100))

    def run_job(job, rows, crash=False):
        write_table(tmp_path / "inbox", job.feed, rows, part=f"{next(part_numbers)}")
        landing = Landing(spark, str(tmp_path / "inbox"))
        if crash:

            class CrashingJob(type(job)):
                def process(self, batch, batch_id):
                    super().process(batch, batch_id)
                    raise InterruptedError("stopped by the test")

            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                CrashingJob(job.target).start(landing).awaitTermination()
        job.start(landing).awaitTermination()
        return collect_rows(job.result())

    return run_job


def make_report_line(
    report_date, obs_date, confirmed, province=None, lat=None, arrived_at=NOON
):
    return {
        "report_date": report_date,
        "arrived_at": arrived_at,
        "country_region": "Italy",
        "province_state": province,
        "last_update": f"{obs_date} 10:00:00",
        "confirmed": f"{confirmed}",
        "lat": lat,
    }


def test_country_forecast_is_removed_when_refit_fails(deliver, warehouse):
    def make_totals(country, day_offset, values):
        return [
            (country, D1 + timedelta(day_offset + t), value, 0)
            for t, value in enumerate(values)
        ]

    job = ForecastStream(warehouse)
    before = deliver(
        job, make_totals("Italy", 0, [50] * 21) + make_totals("Chad", 1, [20] * 20)
    )
    assert {row[0] for row in before} == {"Italy"}
    after = deliver(
        job,
        make_totals("Italy", 21, [10**9]) + make_totals("Chad", 0, [20]),
        crash=True,
    )
    expected = [("Chad", D1 + timedelta(day), 20.0) for day in (21, 22, 23)]
    assert_same_rows(after, expected, tolerance=1e-9)
