"""Refresh a country's forecast whenever new totals for it arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseline.model import STORED_TOTALS, TableSpec, partition_by_hash
from caseline.operators.forecast import WINDOW, fit_series, project
from caseline.operators.merge import get_latest_per_key
from caseline.operators.series import get_latest_days
from caseline.session import cached
from caseline.sources.landing import Landing
from caseline.streaming.base import StreamJob

_SERIES_KEY = ["country"]
_REVISION_ORDER = ["landed_at", "file", "infections"]


class ForecastStream(StreamJob):
    """Maintain each country's latest 21 totals and the forecast fitted to them.

    Totals for the same day are deduplicated by latest file, then by highest value within a file.
    The result is therefore independent of batch boundaries, and downward revisions are preserved.
    """

    name = "stream_forecast_refresh"
    feed = STORED_TOTALS
    windows = TableSpec(
        "live_fit_windows",
        "country string, obs_date date, infections bigint, landed_at timestamp, file string",
        key=STORED_TOTALS.key,
        partitioning=partition_by_hash(*_SERIES_KEY),
    )
    # A country with no current forecast keeps one placeholder row of nulls.
    forecasts = TableSpec(
        "live_forecasts",
        "country string, obs_date date, forecast_infections double",
        key=STORED_TOTALS.key,
        partitioning=partition_by_hash(*_SERIES_KEY),
    )

    def stream(self, source: Landing, files_per_batch: int | None) -> DataFrame:
        metadata_cols = (
            "_metadata.file_modification_time AS landed_at",
            "_metadata.file_path AS file",
        )
        return super().stream(source, files_per_batch).selectExpr("*", *metadata_cols)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def upsert_totals(existing: DataFrame) -> DataFrame:
            latest = get_latest_per_key(
                existing.unionByName(totals), self.windows.key, _REVISION_ORDER
            )
            return get_latest_days(latest, _SERIES_KEY, WINDOW)

        windows = self.target.table(self.windows)
        with cached(batch.select(*self.windows.columns)) as totals:
            buckets = windows.rewrite(totals, upsert_totals)
            affected_keys = totals.select(*_SERIES_KEY).distinct()
            fits = fit_series(
                windows.read(buckets).join(affected_keys, _SERIES_KEY, "left_semi"),
                _SERIES_KEY,
            )
            updates = affected_keys.join(project(fits), _SERIES_KEY, "left").select(
                *self.forecasts.columns
            )
            self.target.table(self.forecasts).rewrite(
                totals,
                lambda existing: existing.join(
                    affected_keys, _SERIES_KEY, "left_anti"
                ).unionByName(updates),
            )

    def result(self) -> DataFrame:
        return self.target.table(self.forecasts).read().filter("obs_date IS NOT NULL")
