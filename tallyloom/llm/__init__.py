"""Operators that prepare a text corpus for training a language model. The rest of the library does not need them."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
