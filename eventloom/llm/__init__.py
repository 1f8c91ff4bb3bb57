"""Operators that turn a large corpus into training data for language models.

A documents table has an integer ``doc_id`` column, a ``text`` column and optional extra columns.
Operators that add columns overwrite existing columns of the same name; all others read only the
columns they specify. Rows with the same ID and text are duplicates of a single document.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
