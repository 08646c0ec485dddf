"""Streaming job that indexes report files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from stakefile.archive.inventory import (
    FILE_KEY_COLUMNS,
    REPORT_KEY_COLUMNS,
    select_report_files,
)
from stakefile.runtime import cached
from stakefile.sources.xml_files import scan_reports
from stakefile.streaming.job import StreamJob, merge_into_totals, is_batch_pending


class ArchiveMonitor(StreamJob):
    """Parse each file once, maintain an index per report and day, and quarantine corrupt files."""

    sources = ("report_archive",)
    arrival = "modified_at"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.quarantine = self.table("quarantine", "path string, status string")
        self.index = self.table(
            "index",
            "folder string, report_date date, file_cnt bigint, unreadable_cnt bigint,"
            " total_bytes bigint, record_cnt bigint, max_serial bigint,"
            " last_modified_at timestamp_ntz",
        )

    def transform(self, archive: DataFrame) -> DataFrame:
        files_df = select_report_files(archive).selectExpr(
            "*", "length(content) AS total_bytes"
        )
        return scan_reports(
            files_df, ["path", *FILE_KEY_COLUMNS, "total_bytes", "modified_at"]
        ).selectExpr(
            "path",
            "status",
            *REPORT_KEY_COLUMNS,
            "1L AS file_cnt",
            "bigint(status != 'readable') AS unreadable_cnt",
            "total_bytes",
            "coalesce(record_cnt, 0) AS record_cnt",
            "serial AS max_serial",
            "modified_at AS last_modified_at",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if is_batch_pending(self.quarantine, batch_id):
                self.quarantine.append(
                    batch_df.filter("unreadable_cnt > 0"), batch_id=batch_id
                )
            merge_into_totals(
                self.index,
                batch_df,
                batch_id,
                REPORT_KEY_COLUMNS,
                max_serial="max",
                last_modified_at="max",
            )

    def result(self) -> DataFrame:
        return self.index.read()
