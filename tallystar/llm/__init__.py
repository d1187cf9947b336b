"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and search.

Documents are rows with an integer `doc_id` and a `text` column. Words are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so they ship with each task and the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
