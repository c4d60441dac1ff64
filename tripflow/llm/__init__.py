"""Operators that prepare text corpora for training language models.

Functions sent to the workers travel by value, so workers need NumPy, PyArrow
and the tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
