"""Text corpus preparation for language-model training. Not imported by the rest of the library."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
