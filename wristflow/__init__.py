"""Spark jobs that clean wrist-sensor data, train an activity classifier and keep it up to date."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers used in Python tasks are serialized with the task and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
