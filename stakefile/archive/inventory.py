"""Archive inventory based on file paths, without parsing file contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakefile.conventions import Conventions
from stakefile.functions import layout
from stakefile.functions.sql import to_aliased_columns
from stakefile.reports.calendar import build_calendar
from stakefile.settings import Days

FILE_KEY_COLUMNS = ("folder", "report_date", "serial")
REPORT_KEY_COLUMNS = ("folder", "report_date")

_PATH_FIELD_EXPRS = {
    "folder": "substring_index(substring_index(path, '/', 2), '/', -1)",
    "report_date": f"try_to_date(right({layout.directory()}, 8), 'yyyyMMdd')",
    "serial": "try_cast(substring_index(substring_index(path, '_', -2), '_', 1) AS bigint)",
}
# A report file must be at the exact path the filing job would write, so the parsed fields are
# valid only if they round-trip to the original path.
_IS_REPORT_FILE = (
    f"folder IN {layout.FOLDERS} AND serial BETWEEN 1 AND {layout.MAX_SERIAL}"
    f" AND year(report_date) > 0 AND path = {layout.xml_path()}"
)


def with_file_keys(
    files: DataFrame, conventions: Conventions = Conventions()
) -> DataFrame:
    """Add `folder`, `report_date` and `serial` columns, which are null for non-report files."""
    normalized_df = files.select(
        *to_aliased_columns(file="struct(*)", path=conventions.usual_path())
    )
    flagged_df = _parse_paths(normalized_df).selectExpr(
        "*", f"{_IS_REPORT_FILE} AS is_report"
    )
    return flagged_df.selectExpr(
        "file.*",
        *(f"IF(is_report, {column}, NULL) AS {column}" for column in FILE_KEY_COLUMNS),
    )


def select_report_files(
    archive: DataFrame, folders: Sequence[str] = layout.FOLDERS
) -> DataFrame:
    """Return the report files in `folders`, with key columns parsed from their paths."""
    return _parse_paths(_filter_by_folders(archive, folders)).filter(_IS_REPORT_FILE)


def count_xml_files(
    archive: DataFrame, days: Days, folders: Sequence[str]
) -> DataFrame:
    """Count files whose name contains "xml" per folder and day, excluding subdirectories."""
    return (
        _parse_paths(
            _filter_by_folders(archive, folders).filter(
                f"contains({layout.file_name()}, 'xml')"
            )
        )
        .filter(f"{layout.directory()} = {layout.DAY_DIRECTORY}")
        .filter(days.cover("report_date"))
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(*to_aliased_columns(xml_file_cnt="count(*)"))
    )


def compute_next_serials(archive: DataFrame, days: Days) -> DataFrame:
    """Return each game report's next serial and output paths, flagging XML paths that exist."""
    next_serial_expr = "(xml_file_cnt + 1)"
    existing_df = _filter_by_folders(archive, layout.GAME_FOLDERS).selectExpr(
        "path AS xml_path", "true AS found"
    )
    return (
        build_calendar(archive.sparkSession, days, layout.GAME_FOLDERS)
        .join(
            count_xml_files(archive, days, layout.GAME_FOLDERS),
            list(REPORT_KEY_COLUMNS),
            "left",
        )
        .fillna(0, "xml_file_cnt")
        .selectExpr("*", f"{layout.xml_path(next_serial_expr)} AS xml_path")
        .join(existing_df, "xml_path", "left")
        .selectExpr(
            *REPORT_KEY_COLUMNS,
            "xml_file_cnt",
            f"{layout.pad_serial(next_serial_expr)} AS next_serial",
            "xml_path",
            f"{layout.package_path(next_serial_expr)} AS zip_path",
            "found IS NOT NULL AS taken",
        )
    )


def filing_calendar(archive: DataFrame, days: Days) -> DataFrame:
    """Return the filing status and serial gaps for each report and day.

    A report is on time if it was filed by the next day. The first gap is the lowest unused number
    among 1 and each serial + 1. Finding it takes two aggregations but avoids sorting a day's files.
    """
    candidate_serials_df = (
        select_report_files(archive)
        .filter(days.cover("report_date"))
        .selectExpr(*FILE_KEY_COLUMNS, "modified_at", "length(content) AS bytes")
        .selectExpr(
            "*", "explode(array_distinct(array(1L, serial, serial + 1))) AS number"
        )
        .groupBy(*REPORT_KEY_COLUMNS, "number")
        .agg(
            *to_aliased_columns(
                bytes="max(bytes) FILTER (WHERE number = serial)",
                filed_at="max(modified_at) FILTER (WHERE number = serial)",
            )
        )
    )
    filing_stats_df = candidate_serials_df.groupBy(*REPORT_KEY_COLUMNS).agg(
        *to_aliased_columns(
            file_cnt="count(filed_at)",
            total_bytes="sum(bytes)",
            max_serial="max(number) FILTER (WHERE filed_at IS NOT NULL)",
            first_free="min(number) FILTER (WHERE filed_at IS NULL)",
            first_filed_at="min(filed_at)",
        )
    )
    return (
        build_calendar(archive.sparkSession, days, layout.FOLDERS)
        .join(filing_stats_df, list(REPORT_KEY_COLUMNS), "left")
        .fillna(0, ["file_cnt", "total_bytes", "max_serial"])
        .selectExpr(
            *REPORT_KEY_COLUMNS,
            "CASE WHEN file_cnt = 0 THEN 'unfiled'"
            " WHEN to_date(first_filed_at) <= report_date + 1 THEN 'on_time'"
            " ELSE 'late' END AS status",
            "file_cnt",
            "total_bytes",
            "max_serial",
            "max_serial - file_cnt AS missing_cnt",
            "IF(first_free < max_serial, first_free, NULL) AS first_missing_serial",
            "first_filed_at",
        )
    )


def _parse_paths(files: DataFrame) -> DataFrame:
    # Use inline() because plain projections would be re-evaluated at each reference in a later filter.
    struct_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in _PATH_FIELD_EXPRS.items()
    )
    return files.selectExpr("*", f"inline(array(struct({struct_fields})))")


def _filter_by_folders(archive: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Filter by path prefix so that predicate pushdown can skip row groups of other folders."""
    return archive.filter(
        " OR ".join(f"startswith(path, 'Reports/{folder}/')" for folder in folders)
    )
