"""Spark jobs for an online betting operator's daily regulatory reporting."""

import sys

from pyspark import cloudpickle

from stakefile.conventions import Conventions
from stakefile.settings import Days, Profile

__all__ = ["Conventions", "Days", "Profile"]
__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
