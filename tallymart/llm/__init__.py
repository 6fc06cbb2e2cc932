"""Operators that turn raw text, web pages and embeddings into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Each operator reads only the
columns it specifies, so additional columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
