"""Validate, train, explain and monitor a shipment review classifier on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run on executors by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
