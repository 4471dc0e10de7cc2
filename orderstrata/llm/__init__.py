"""LLM training data preparation: labelling, deduplication, scoring and mixing.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Operators read only the columns they
specify, so other columns may have any name. Each operator documents how it handles nulls, empty
strings, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
