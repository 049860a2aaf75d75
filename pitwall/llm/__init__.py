"""Operators that turn a text corpus into language-model training data.

Each module holds one operator as a plain function over DataFrames;
:mod:`pitwall.llm.queries` applies them to the stored corpus tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
