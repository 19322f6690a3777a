"""Text corpus preparation for language model training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame of documents with `doc_id` and `text`. Other columns pass through, unless an
operator adds a column of the same name, which overwrites it. Input must be deterministic: it may be read twice.
"""

import sys

from pyspark import cloudpickle

from balancete.functions import columns

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(columns)
