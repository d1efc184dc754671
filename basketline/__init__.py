"""Consumer price indexes on Spark, from raw price files to the published report."""

import sys

from pyspark import cloudpickle

from basketline.config import DateWindow, IndexConfig

__all__ = ["DateWindow", "IndexConfig"]
__version__ = "0.1.0"

# Pickle the helpers that run in Python workers by value, so executors do not need the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
