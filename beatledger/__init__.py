"""Incident-report analytics on PySpark: ingest, rollups, alerts, serving tables and reports."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
