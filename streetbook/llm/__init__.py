"""Operators that prepare a text corpus for training language models.

Every operator processes texts of any length without truncation, treats null text as empty, and
returns an empty DataFrame for empty input. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
