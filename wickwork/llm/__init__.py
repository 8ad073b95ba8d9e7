"""Text preparation for language model training: filtering, deduplication, tokenization, search and archiving.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. Operators that annotate documents
preserve all input rows and columns, overwriting any column that has the same name as an output column.
"""

from pyspark import cloudpickle

import wickwork

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(wickwork)
