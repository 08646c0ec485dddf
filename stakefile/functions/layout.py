"""Report paths, as SQL expressions over the columns `folder`, `report_date` and a serial number.

    Reports/<folder>/<yyyy>/<MM>_<Month>/<yyyyMMdd>/<stem>_<serial>_<yyyyMMdd>.xml

A game report is a single file with a ZIP in the same directory, and its serial increments on each
rerun. A player report is split into files numbered by serial, which share one ZIP in the `Zip`
subfolder.
"""

# Folder names of the four reports.
CASINO = "onlineCasinoGames"
FIXED_ODDS = "onlineFixedOddsBetting"
ACTIVITY = "playerActivity"
REGISTRATION = "playerRegistration"

GAME_FOLDERS = (CASINO, FIXED_ODDS)
PLAYER_FOLDERS = (ACTIVITY, REGISTRATION)
FOLDERS = GAME_FOLDERS + PLAYER_FOLDERS

MIB = 1024 * 1024
MAX_SERIAL = 999_999_999

_IS_GAME_REPORT = f"folder IN ('{CASINO}', '{FIXED_ODDS}')"
_FILE_PREFIX = f"IF({_IS_GAME_REPORT}, 'RRI_gameSummary', folder)"
_DATE_STAMP = "date_format(report_date, 'yyyyMMdd')"

REPORT_TYPE = f"IF({_IS_GAME_REPORT}, 'RRI_gameSummary', concat('RRI_', folder))"
DAY_DIRECTORY = (
    "concat('Reports/', folder, date_format(report_date, '/yyyy/MM_MMMM/yyyyMMdd'))"
)


def pad_serial(serial: str = "serial") -> str:
    """Return SQL that zero-pads a serial to three digits without truncating longer ones."""
    return f"lpad({serial}, greatest(3, length({serial})), '0')"


def xml_path(serial: str = "serial") -> str:
    return f"concat({_path_without_extension(serial)}, '.xml')"


def package_path(serial: str = "serial") -> str:
    """Return SQL for the path of the ZIP that contains the file with this serial."""
    shared_zip_stem = f"concat({DAY_DIRECTORY}, '/Zip/', folder, '_', {_DATE_STAMP})"
    return f"concat(IF({_IS_GAME_REPORT}, {_path_without_extension(serial)}, {shared_zip_stem}), '.zip')"


def file_name(path: str = "path") -> str:
    return f"substring_index({path}, '/', -1)"


def directory(path: str = "path") -> str:
    """Return SQL for the parent directory of a path, without the trailing slash."""
    return f"left({path}, length({path}) - length({file_name(path)}) - 1)"


def _path_without_extension(serial: str) -> str:
    return f"concat({DAY_DIRECTORY}, '/', {_FILE_PREFIX}, '_', {pad_serial(serial)}, '_', {_DATE_STAMP})"
