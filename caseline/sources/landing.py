"""The landing zone, from which every load job reads its feeds.

Each feed is either a Parquet table, ``<feed>.parquet``, or a directory of downloaded files:

    daily_reports/**/MM-DD-YYYY.csv
    wide_files/<publication>/*{confirmed,deaths,recovered}*.csv
    count_workbooks/**/*YYYY-MM-DD*.xlsx
    nowcast_workbooks/<area>/*.xlsx
    feature_files/{state,county}/*.{json,geojson}[.gz]

A file's modification time is used as its fetch time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    regexp_replace,
    regexp_substr,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from caseline.functions.dates import extract_iso_date
from caseline.functions.literals import literal
from caseline.functions.names import NameRule
from caseline.model import (
    COUNT_WORKBOOKS,
    DAILY_REPORTS,
    FEATURE_FILES,
    NOWCAST_WORKBOOKS,
    REGION_CODES,
    WIDE_FILES,
    TableSpec,
)
from caseline.session import create_empty_df
from caseline.sources import dated_csv
from caseline.sources.tables import (
    MAX_NAME_RULES,
    has_table,
    read_feed,
    read_name_rules,
    read_table,
    table_path,
)

_FILE_PATTERNS = {
    DAILY_REPORTS: dated_csv.FILE_PATTERN,
    WIDE_FILES: "*{confirmed,infections,deaths,recovered}*.csv",
    COUNT_WORKBOOKS: "*[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]*.xlsx",
    NOWCAST_WORKBOOKS: "*.xlsx",
    FEATURE_FILES: "*{json,json.gz}",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, a file stream ignores files modified over a week before the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Landing:
    """A landing directory containing feeds and lookup tables.

    With ``fetched_since``, batch jobs load incrementally and skip earlier downloads. If files land
    as they are fetched, using the last completed run's start time is equivalent to a full load.

    Set ``multiline_reports`` if fields in the daily report files contain line breaks. Increase
    ``max_name_rules`` to allow a larger name rules table.
    """

    spark: SparkSession
    folder: str
    fetched_since: datetime | None = None
    multiline_reports: bool = False
    max_name_rules: int = MAX_NAME_RULES

    def feed(self, spec: TableSpec) -> DataFrame:
        """Read a feed's landed data, filtered by ``fetched_since`` where applicable."""
        landed_df = self._everything(spec)
        if self.fetched_since is None or "fetched_at" not in spec.columns:
            return landed_df
        recent_df = landed_df.filter(f"fetched_at >= {literal(self.fetched_since)}")
        if spec == WIDE_FILES:
            # A new file may complete a set whose other files are older.
            return landed_df.join(recent_df, "set_id", "left_semi").select(
                *spec.columns
            )
        return recent_df

    def report_days(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Return the ``report_date`` of each report in the date range, possibly with duplicates.

        Header-only files are excluded.
        """
        if self._has_table(DAILY_REPORTS):
            return self.report_lines(start_date, end_date).select("report_date")
        report_files = dated_csv.list_report_files(
            self.spark, self._files(DAILY_REPORTS), start_date, end_date
        )
        dates = lit(sorted({file.day for file in report_files if file.has_lines})).cast(
            "array<date>"
        )
        return self.spark.range(1).select(explode(dates).alias("report_date"))

    def report_lines(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> DataFrame:
        """Read the lines of the daily reports within the inclusive date range."""
        if not self._has_table(DAILY_REPORTS):
            reports_dir = self._files(DAILY_REPORTS)
            return dated_csv.read_report_files(
                self.spark,
                reports_dir,
                start_date,
                end_date,
                multiline=self.multiline_reports,
            )
        return read_table(self.spark, self.folder, DAILY_REPORTS).filter(
            _build_date_filter(start_date, end_date)
        )

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a streaming DataFrame.

        Report files are streamed as paths in a single ``file`` column, since their layouts can
        only be detected in batch mode. Call ``opened`` on each micro-batch to read them.
        """
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._has_table(spec) or spec not in _FILE_PATTERNS:
            stream_df = reader.schema(spec.schema).parquet(
                table_path(self.folder, spec)
            )
            return stream_df.selectExpr(*spec.columns)
        files_df = self._downloads(spec, reader.schema(_BINARY_FILE_SCHEMA))
        if spec == DAILY_REPORTS:
            return files_df.selectExpr("_metadata.file_path AS file")
        return _to_landing_schema(files_df, spec)

    def opened(self, batch_df: DataFrame) -> DataFrame:
        """Read the report files listed in a micro-batch. Return any other batch unchanged."""
        if batch_df.columns != ["file"]:
            return batch_df
        paths = [dated_csv.literal_path(row.file) for row in batch_df.collect()]
        return dated_csv.read_report_files(
            self.spark, paths, multiline=self.multiline_reports
        )

    @property
    def scope(self) -> str:
        """A label for the fetch time range, under which load jobs log rejected files."""
        since = self.fetched_since
        return f"since-{since.isoformat().replace(':', '')}" if since else "all"

    @cached_property
    def rules(self) -> list[NameRule]:
        """The landing directory's name rules, or the standard rules if the table is missing."""
        return read_name_rules(self.spark, self.folder, self.max_name_rules)

    def region_codes(self) -> DataFrame:
        """Read the county region code lookup, or return an empty DataFrame if it is missing."""
        if self._has_table(REGION_CODES):
            return read_table(self.spark, self.folder, REGION_CODES)
        return create_empty_df(self.spark, REGION_CODES.schema)

    def _everything(self, spec: TableSpec) -> DataFrame:
        if self._has_table(spec) or spec not in _FILE_PATTERNS:
            return read_feed(self.spark, self.folder, spec)
        if spec == DAILY_REPORTS:
            return self.report_lines()
        return _to_landing_schema(self._downloads(spec), spec)

    def _downloads(
        self, spec: TableSpec, stream_reader: DataStreamReader | None = None
    ) -> DataFrame:
        reader = (stream_reader or self.spark.read).format("binaryFile")
        reader = reader.option("recursiveFileLookup", True)
        return reader.load(self._files(spec), pathGlobFilter=_FILE_PATTERNS[spec])

    def _has_table(self, spec: TableSpec) -> bool:
        return has_table(self.spark, self.folder, spec)

    def _files(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}"


def _build_date_filter(start_date: date, end_date: date) -> str:
    return f"report_date BETWEEN {literal(start_date)} AND {literal(end_date)}"


def _to_landing_schema(files_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Map binary files to a landed table's schema, deriving metadata from their paths."""
    file_name = substring_index("path", "/", -1)
    parent_dir = regexp_replace("path", "/[^/]*$", "")
    parent_name = substring_index(parent_dir, "/", -1)
    measure = regexp_substr(file_name, lit("deaths|recovered"))
    columns = {
        "file_id": xxhash64("path"),
        "fetched_at": col("modificationTime"),
        "body": col("content"),
        "set_id": xxhash64(parent_dir),
        "measure_name": coalesce(measure, lit("infections")),
        "published_on": extract_iso_date(file_name),
        "area": parent_name,
        "feed": parent_name,
        "content_encoding": when(file_name.endswith(".gz"), "gzip"),
    }
    return files_df.select(
        *(columns[c].cast(dtype).alias(c) for c, dtype in spec.types.items())
    )
