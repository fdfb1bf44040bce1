"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Every row is a document, including duplicate rows and rows with a null id.
- Null text is treated as empty. Text is never truncated for performance.
- Empty input produces an empty result with the usual schema.
- Added columns overwrite existing columns of the same name. All other columns are preserved.
"""

import sys

from pyspark import cloudpickle

# Serialize code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
