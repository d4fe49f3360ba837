"""Pipeline orchestration: run all loads, then the forecast and extracts on the updated tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from caseline import files
from caseline.model import (
    FEATURE_FILES,
    NOWCAST_WORKBOOKS,
    SERIES_COLUMNS,
    STORED_COUNTIES,
    STORED_NOWCASTS,
    STORED_REPORTS,
    STORED_SERIES,
    STORED_STATES,
    STORED_TOTALS,
    WIDE_FILES,
)
from caseline.operators.columns import union_by_name, union_with_label
from caseline.plans import extracts, forecasts, loads
from caseline.plans.new_downloads import load_new_downloads
from caseline.session import run_concurrently
from caseline.sinks.warehouse import Warehouse
from caseline.sources.geojson import COUNTY_FEED, STATE_FEED
from caseline.sources.landing import Landing

logger = logging.getLogger(__name__)

# Maps each load job to its target table. No table is shared, so the loads run concurrently.
LOADS = {
    "daily_report_load": STORED_REPORTS,
    "wide_series_load": STORED_SERIES,
    "cumulative_counts_load": STORED_TOTALS,
    "state_snapshot_load": STORED_STATES,
    "county_snapshot_load": STORED_COUNTIES,
    "nowcast_load": STORED_NOWCASTS,
}
# Loads that read a feed's full download archive rather than a single day.
_ARCHIVES = {
    "wide_series_load": WIDE_FILES,
    "state_snapshot_load": FEATURE_FILES,
    "county_snapshot_load": FEATURE_FILES,
    "nowcast_load": NOWCAST_WORKBOOKS,
}
FORECAST = "forecast_infections"
PUBLISH = "publish_extracts"
JOBS = (*LOADS, FORECAST, PUBLISH)


@dataclass(frozen=True)
class PipelineRun:
    """A single pipeline run. No job reads the system clock, so a run can be repeated at any time.

    The daily report and the count workbooks are selected by the date of ``run_time`` unless
    ``report_day`` or ``counts_day`` overrides it. ``strict`` enables optional data quality checks.
    With ``only_new``, loads skip downloads already processed by earlier incremental runs.
    """

    source: Landing
    target: Warehouse
    run_time: datetime
    report_day: date | None = None
    counts_day: date | None = None
    strict: bool = False
    only_new: bool = False

    def run(self, job: str | None = None) -> DataFrame:
        """Run the full pipeline, or one named job, and return a manifest of its outputs.

        A restarted pipeline run skips completed jobs. If a load fails, the other loads still
        finish, but the forecast and publish jobs do not run.
        """
        if job is not None:
            self._job(job)()
            return self.manifest([job])
        logger.info("Running the cycle for %s.", self.run_time.isoformat())
        for phase in (LOADS, (FORECAST, PUBLISH)):
            run_concurrently(
                self.target.spark, *(partial(self._run_once, name) for name in phase)
            )
        return self.manifest(JOBS)

    def manifest(self, jobs: Iterable[str]) -> DataFrame:
        """Compute each output's row count, date range and total infections from its files."""
        outputs = {
            name: df.select("obs_date", "infections")
            for job in jobs
            for name, df in self._products(job).items()
        }
        output_rows = union_with_label("product", outputs)
        # Add a null-dated placeholder row per output so empty outputs appear in the manifest.
        output_names = explode(lit(list(outputs))).alias("product")
        return (
            union_by_name(
                [output_rows, self.target.spark.range(1).select(output_names)]
            )
            .groupBy("product")
            .agg(
                count("obs_date").alias("row_count"),
                F.min("obs_date").alias("first_date"),
                F.max("obs_date").alias("last_date"),
                F.sum("infections").alias("infections"),
            )
        )

    @property
    def _days(self) -> tuple[date, date]:
        run_day = self.run_time.date()
        return self.report_day or run_day, self.counts_day or run_day

    def _run_once(self, job: str) -> None:
        label = "_".join([forecasts.run_label(self.run_time), *map(str, self._days)])
        success_marker = self.target.path("cycles", label, job)
        if files.exists(self.target.spark, success_marker):
            logger.info("Skipping %s, which this cycle has already finished.", job)
            return
        self._job(job)()
        files.write_text(self.target.spark, success_marker, "")

    def _job(self, name: str) -> Callable[[], object]:
        if name not in JOBS:
            raise ValueError(
                f"There is no job {name!r}; choose one of {', '.join(JOBS)}."
            )
        downstream_jobs = {FORECAST: self._forecast, PUBLISH: self._publish}
        return partial(self._load, name) if name in LOADS else downstream_jobs[name]

    def _load(self, name: str) -> None:
        report_day, counts_day = self._days
        load_fn = {
            "daily_report_load": partial(
                loads.load_daily_report, run_day=report_day, strict=self.strict
            ),
            "wide_series_load": partial(loads.load_wide_series, strict=self.strict),
            "cumulative_counts_load": partial(
                loads.load_cumulative_counts, run_day=counts_day
            ),
            "state_snapshot_load": partial(loads.load_area_snapshots, feed=STATE_FEED),
            "county_snapshot_load": partial(
                loads.load_area_snapshots, feed=COUNTY_FEED
            ),
            "nowcast_load": loads.load_nowcasts,
        }[name]
        if self.only_new and name in _ARCHIVES:
            load_new_downloads(
                self.source, self.target, _ARCHIVES[name], LOADS[name], load_fn
            )
        else:
            load_fn(self.source, self.target)

    def _forecast(self) -> None:
        forecasts.run_forecasts(
            self.target.read_tables(SERIES_COLUMNS), self.target, self.run_time
        )

    def _publish(self) -> None:
        tables = self.target.read_tables(extracts.EXTRACTED_TABLES)
        extracts.publish_extracts(
            tables, self.source.region_codes(), self.target.path("extracts")
        )

    def _products(self, job: str) -> dict[str, DataFrame]:
        target = self.target
        if job == PUBLISH:
            path = target.path("extracts")
            return {
                extract.name: extract.read(target.spark, path)
                for extract in extracts.EXTRACTS
            }
        if job == FORECAST:
            run_label = forecasts.run_label(self.run_time)
            forecast_rows = forecasts.read_histories(target, SERIES_COLUMNS, run_label)
            return {
                job: forecast_rows.selectExpr("obs_date", "bigint(NULL) AS infections")
            }
        return {job: target.table(LOADS[job]).read()}
