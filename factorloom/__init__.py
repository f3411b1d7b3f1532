"""Cross-sectional equity factor research on Spark, from raw price bars to profit and loss."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy and pandas helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
