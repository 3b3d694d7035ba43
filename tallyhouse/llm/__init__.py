"""Operators that turn a raw corpus into training data for language models.

Each document is a row with an id column and a text column, named by the `key` and `text`
parameters. All operators process the full text, treat null text as empty and return an empty result
for empty input. Other columns are ignored or passed through, and output columns overwrite existing
columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
