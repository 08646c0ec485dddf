"""The XML envelope (declaration and root element) that wraps every report file."""

from datetime import datetime

from stakefile.conventions import Conventions
from stakefile.functions import layout
from stakefile.functions.markup import Element, Markup, raw_value
from stakefile.settings import Profile

# Constants defined by the regulator's format.
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
ROOT_TAG = "rri:gamingReport"
CLOSING_TAG = f"</{ROOT_TAG}>\n"
NAMESPACES = {
    "xmlns:rri": "urn:GSA:RRI:1.0:GSA:rri",
    "xmlns:xsi": "http://www.w3.org/2001/XMLSchema-instance",
}
PERIOD_ATTRIBUTES = {"periodType": "RRI_day", "periodStart": raw_value("report_date")}


def format_timestamp(run_time: datetime) -> str:
    """Format a run time as a report timestamp: yyyy-MM-ddTHH:mm:ss."""
    return run_time.isoformat(timespec="seconds")


def build_opening_markup(
    profile: Profile,
    run_time: datetime,
    indented: bool,
    serial: str = "serial",
    conventions: Conventions = Conventions(),
) -> Markup:
    """Build the XML declaration and root start tag from `folder`, `report_date` and `report_id`."""
    attributes = {
        "version": "1.0",
        "operatorId": profile.operator,
        "partitionId": "1",
        **PERIOD_ATTRIBUTES,
        "reportType": raw_value(layout.REPORT_TYPE),
        "reportId": raw_value("report_id"),
        "seqNumber": raw_value(layout.pad_serial(serial)),
        "dateTime": format_timestamp(run_time),
    }
    renamed_attributes = {
        conventions.spelling(name): value for name, value in attributes.items()
    }
    envelope = Element(ROOT_TAG, **NAMESPACES, **renamed_attributes)
    line_end = "\n" if indented else ""
    return envelope.start_tag(before=XML_DECLARATION + line_end, after=line_end)
