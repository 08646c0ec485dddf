"""Standard-library parsers for paths, files and numbers, independent of the jobs under test."""

import io
import re
import zipfile
import zlib
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from functools import cache, cached_property
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from stakefile.functions.layout import FOLDERS, GAME_FOLDERS
from tests.support.tables import read_rows

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
LEGACY_END = '</?xml version="1.0" encoding="UTF-8" standalone="yes"?>'


def xml_path(folder, day, serial):
    stem = "RRI_gameSummary" if folder in GAME_FOLDERS else folder
    return f"Reports/{folder}/{day:%Y/%m_%B/%Y%m%d}/{stem}_{serial:03}_{day:%Y%m%d}.xml"


def zip_path(folder, day, serial):
    if folder in GAME_FOLDERS:
        return xml_path(folder, day, serial).removesuffix("xml") + "zip"
    return f"Reports/{folder}/{day:%Y/%m_%B/%Y%m%d}/Zip/{folder}_{day:%Y%m%d}.zip"


def parse_report_path(path):
    """Return (folder, day, serial) for a valid report path, otherwise (None, None, None)."""
    if match := re.fullmatch(r"Reports/(\w+)/.*_([0-9]{1,9})_([0-9]{8})\.xml", path):
        folder = match[1]
        serial = int(match[2])
        date_str = match[3]
        day = parse_date(f"{date_str[:4]}-{date_str[4:6]}-{date_str[6:]}")
        if (
            folder in FOLDERS
            and day
            and serial
            and path == xml_path(folder, day, serial)
        ):
            return folder, day, serial
    return None, None, None


@dataclass
class ArchiveFile:
    path: str
    modified_at: datetime
    content: bytes

    def __post_init__(self):
        self.name = self.path.rpartition("/")[2]
        self.folder, self.day, self.serial = parse_report_path(self.path)

    @cached_property
    def envelope(self):
        root = parse(self.content)
        return root if root and root.tagName == "rri:gamingReport" else None

    @property
    def status(self):
        if self.content.rstrip().endswith(LEGACY_END.encode()):
            return "legacy"
        return "readable" if self.envelope else "damaged" if self.content else "empty"

    @property
    def legacy_body(self):
        if self.status != "legacy":
            return None
        xml_bytes = self.content.replace(LEGACY_END.encode(), b"</body>")
        return parse(
            xml_bytes.replace(
                XML_DECLARATION.encode(), b'<body xmlns:rri="urn:legacy">'
            )
        )

    def records(self, tag):
        return (
            [e for e in children(self.envelope) if e.tagName == tag]
            if self.envelope
            else []
        )


@cache
def archive(data_dir):
    return [ArchiveFile(**row) for row in read_rows(data_dir, "report_archive")]


def list_report_files(data_dir, *folders):
    """Return report files in the given folders (default: all), sorted by folder, day and serial."""
    files = [file for file in archive(data_dir) if file.folder in (folders or FOLDERS)]
    return sorted(files, key=lambda file: (file.folder, file.day, file.serial))


def parse(content):
    try:
        return minidom.parseString(content.decode("utf-8-sig")).documentElement
    except (ExpatError, UnicodeDecodeError):
        return None


def children(element):
    return [node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE]


def find(element, tag, index=0):
    matches = element.getElementsByTagName(tag) if element else []
    return matches[index] if matches else None


def text(element, name):
    return (
        element.getAttribute(name) if element and element.hasAttribute(name) else None
    )


def shape(element):
    """Convert an element to nested (tag, ordered attributes, children) tuples."""
    return (
        element.tagName,
        list(element.attributes.items()),
        [shape(e) for e in children(element)],
    )


def parse_amount(value):
    is_valid = re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", value or "")
    return Decimal(value) if is_valid and Decimal(value).copy_abs() < 10**26 else None


def parse_integer(value):
    is_valid = re.fullmatch(r"-?[0-9]+", value or "")
    return int(value) if is_valid and -(2**63) <= int(value) < 2**63 else None


def parse_date(value):
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value or "")
            else None
        )
    except ValueError:
        return None


def read_zip_members(content):
    """Return a ZIP file's members as (name, bytes) pairs, or None if it is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            return [
                (entry.filename, package.read(entry)) for entry in package.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None
