"""Spark jobs that turn the raw logs of a pool-boiling laboratory into validated, fitted results.

A *trial* is one experiment on one setup, and a *run* is one power step within a trial. A *record*
is a logger line with a timestamp and at least one reading. A run's *tail* is its last few records,
taken once the rod has reached steady state.
"""

import sys

from pyspark import cloudpickle

from runframe.session import build_session
from runframe.settings import Free, Settings

__all__ = ["Free", "Settings", "build_session"]

# Serialize executor-side functions by value, so executors only need numpy, pandas and pyarrow and
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
