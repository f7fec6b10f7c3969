"""Operators that prepare a document corpus for language model training.

All operators take a DataFrame with an integer `doc_id` and a `text`, and follow these conventions:

- Null text is treated as empty. Null ids sort last.
- Every input row produces a result, so duplicate rows produce duplicate results.
- Other input columns are ignored, regardless of their names.
- Texts are processed whole. A task needs memory for a few megabytes of text or the longest text.
- Intermediate results are written to `spark.checkpoint.dir`, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
