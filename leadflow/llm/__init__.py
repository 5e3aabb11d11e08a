"""Operators that turn a raw text corpus into training data for language models.

Functions that run inside tasks are pickled by value, so executors need NumPy, PyArrow and
``tokenizers`` but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
