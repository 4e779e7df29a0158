"""Operators that prepare a text corpus for training language models.

Inputs are DataFrames with an integer `doc_id` column and a `text` column. Unless documented
otherwise, null text is treated as empty, null IDs are passed through, duplicate rows are processed
independently, extra columns are ignored regardless of name, and empty input produces empty output.
Invalid UTF-8 bytes are decoded as the replacement character, U+FFFD.

The package is pickled by value, so executors need its dependencies but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
