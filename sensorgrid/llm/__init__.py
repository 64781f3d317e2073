"""Operators that turn a text corpus into training data for language models.

Each takes and returns DataFrames; :mod:`sensorgrid.llm.queries` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from sensorgrid.sinks import file_tasks

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(file_tasks)
