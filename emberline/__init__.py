"""PySpark batch and streaming jobs for temperature and smoke sensor telemetry."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
