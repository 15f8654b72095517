"""Operators that turn a raw text corpus into training data for language models.

Document operators read ``doc_id`` and ``text`` and ignore other columns, regardless of name. Unless documented
otherwise, null text is treated as empty, rows with a null id are dropped, rows are deduplicated by id (keeping the
lexicographically greatest text), and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
