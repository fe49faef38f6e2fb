"""Waybill: validated, idempotent delivery of broker messages into durable tables, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the Arrow helpers with their tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
