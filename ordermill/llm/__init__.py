"""Operators that turn raw text into training data for language models.

See README.md in this folder for what each one does. Nothing else in ordermill depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need ordermill installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
