"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``
column, and *words* are delimited by ASCII whitespace. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
