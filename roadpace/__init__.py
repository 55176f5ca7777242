"""Vehicle telemetry on Spark: clean readings, train speed and congestion models, score live traffic."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks and
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
