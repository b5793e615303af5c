"""Operators that turn a documents table into training data for language models.

A documents table has ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

- null text is treated as empty, and text is never truncated;
- every input row gets a result, including duplicate rows;
- rows with a duplicate or null ``doc_id`` are each evaluated on their own text;
- other columns are never read, regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
