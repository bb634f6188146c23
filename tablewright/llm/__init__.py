"""Operators that prepare document collections for training language models.

Each module holds one operator over a table of documents (or vectors) and the
thin query that applies it to a table folder.  Nothing else in the library
imports this subpackage.

The functions that run inside Python workers are shipped with the job by
value, so executors need the third-party packages but no copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
