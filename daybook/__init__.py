"""Daily warehouse jobs on Spark: session hours, a versioned user dimension and an exchange-rate lake."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so tasks include the code they need and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
