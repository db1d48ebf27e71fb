"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that they ship with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
