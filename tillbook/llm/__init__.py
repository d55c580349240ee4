"""Text corpus preparation for LLM training: filtering, deduplication, mixing and sharding.

Operators expect `doc_id` and `text` columns, and some also need `source`. Each input row is one
document, even if IDs or entire rows are duplicated, and null text is treated as empty. Additional
columns may have any name: reports drop them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
