"""Operators that prepare a text corpus for training language models.

Operators read only the columns listed in their docstrings, so extra columns never collide with
internal column names. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

from footfall import errors

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
