"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless an operator documents otherwise:

- Null text is treated as an empty string. Each text is processed in full by one task, regardless of length.
- A null `doc_id` is preserved and sorts last.
- Reports have one row per input row, and duplicate rows get identical results.
- Reports exclude extra input columns, regardless of name. Filters pass them through unchanged.
- An empty corpus returns an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
