"""Jobs over the `report_archive` table in a directory of Parquet tables.

Output is written under `root`, which defaults to a new directory in the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from stakefile.archive import inventory, legacy, packages, validation
from stakefile.archive.migration import migrate
from stakefile.archive.resequence import resequence
from stakefile.conventions import Conventions
from stakefile.defaults import PERIOD, PROFILE
from stakefile.functions import layout
from stakefile.operators.grouping import union_all
from stakefile.runtime import checkpoint_to_storage, new_output_path
from stakefile.settings import Days, Profile
from stakefile.sinks.files import FileTree, write_files
from stakefile.sinks.tables import Table
from stakefile.sinks.upload import DropFolder, Transport, upload_packages
from stakefile.sources.folders import list_files
from stakefile.sources.warehouse import read_table
from stakefile.storage import SharedPath


def report_file_scan(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Restore the archive to a directory tree and list its files, identifying the report files."""
    root = root or new_output_path(spark, "restored-archive")
    write_files(_read_archive(spark, data_dir), root)
    return inventory.with_file_keys(list_files(spark, root), conventions).selectExpr(
        "path",
        f"{layout.file_name()} AS file_name",
        "bytes",
        f"bytes / {layout.MIB} AS size_mib",
        "endswith(path, '.xml') AS is_xml",
        *inventory.FILE_KEY_COLUMNS,
    )


def next_report_serials(
    spark: SparkSession, data_dir: str, days: Days = PERIOD
) -> DataFrame:
    """Return the next rerun number and file names for every game report and day."""
    return inventory.compute_next_serials(_read_archive(spark, data_dir), days)


def filing_calendar(
    spark: SparkSession, data_dir: str, days: Days = PERIOD
) -> DataFrame:
    """Return whether each report was filed on time, late or never, and flag missing files."""
    return inventory.filing_calendar(_read_archive(spark, data_dir), days)


def legacy_game_report_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rewrite legacy game reports as well-formed files. `<root>/unrepaired` lists the failures."""
    root = root or new_output_path(spark, "repaired")
    repair_results = checkpoint_to_storage(
        legacy.repair_game_reports(_read_archive(spark, data_dir))
    )
    repaired = repair_results.filter("xml IS NOT NULL")
    write_files(repaired.selectExpr("path", "CAST(xml AS binary) AS content"), root)
    Table(spark, f"{root}/unrepaired", "path string").replace(
        repair_results.filter("xml IS NULL")
    )
    return repaired


def legacy_activity_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the account records from legacy activity files, with corrected deposit amounts."""
    return legacy.recover_activity_records(_read_archive(spark, data_dir))


def legacy_registration_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the player records from legacy registration files."""
    return legacy.recover_registration_records(_read_archive(spark, data_dir))


def resequence_reports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rewrite each player report with its readable files numbered without gaps."""
    return resequence(
        _read_archive(spark, data_dir), root or new_output_path(spark, "resequenced")
    )


def zip_packages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Repack all report files and list the members as read back from the ZIPs."""
    return packages.repack(
        _read_archive(spark, data_dir), root or new_output_path(spark, "packages")
    )


def delivery_manifest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a manifest of each archived package's upload fields and whether it is deliverable."""
    table = Table(
        spark,
        root or new_output_path(spark, "delivery-manifest"),
        packages.MANIFEST_SCHEMA,
    )
    table.replace(packages.build_manifest(_read_archive(spark, data_dir)))
    return table.read()


def package_content_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that archived ZIPs contain exactly the expected report files, byte for byte."""
    return packages.audit_package_contents(_read_archive(spark, data_dir))


def package_upload(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    send: Transport | None = None,
    xsd_path: str | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Upload every deliverable package, by default to `<root>/outbox`, and return the receipts.

    A package that fails schema validation is marked `held_back`, with the reason as its `reply`.
    """
    root = root or new_output_path(spark, "upload")
    archive = _read_archive(spark, data_dir)
    send = send or DropFolder(FileTree(SharedPath(spark, f"{root}/outbox")))
    validated = packages.validate_packages(archive, xsd_path)
    valid = validated.filter("reason IS NULL")
    rejected = validated.filter("reason IS NOT NULL")
    return union_all(
        upload_packages(valid, archive, send, f"{root}/receipts", connections),
        rejected.selectExpr(
            "* EXCEPT (reason)", "'held_back' AS status", "reason AS reply"
        ),
    )


def archive_migration(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    profile: Profile = PROFILE,
) -> DataFrame:
    """Migrate all reports to a new root, repaired and repacked, and return each file's outcome."""
    return migrate(
        _read_archive(spark, data_dir),
        root or new_output_path(spark, "migrated"),
        profile,
    )


def regulator_schema_validation(
    spark: SparkSession, data_dir: str, xsd_path: str | None = None
) -> DataFrame:
    """Validate every report file against `xsd_path`, defaulting to the bundled layout schema."""
    return validation.validate_archive(_read_archive(spark, data_dir), xsd_path)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_archive")
