"""End-to-end filing runs over a folder of Parquet tables.

Each run writes to `root` if given, or otherwise to a new folder in the session's shared folder.
"""

import posixpath
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stakefile.defaults import PROFILE, REPORT_DAY, RUN_TIME
from stakefile.reports import activity
from stakefile.runtime import checkpoint_to_storage, new_output_path
from stakefile.settings import Days
from stakefile.sinks.files import FileTree
from stakefile.sinks.upload import DropFolder
from stakefile.sources.warehouse import SCHEMAS, Warehouse, read_table
from stakefile.storage import SharedPath

BACKFILL_WEEK = Days(REPORT_DAY - timedelta(days=6), REPORT_DAY)
