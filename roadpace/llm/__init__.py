"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. All operators process the full text, treat null text as
empty, ignore columns they do not reference, and return an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
