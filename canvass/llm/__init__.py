"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` and a `text` column. Unless noted otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- documents are processed in full, without truncation;
- a null `doc_id` is preserved, and sorts last when one row must be selected;
- each input row, including duplicates, produces one output row, so empty input gives empty output;
- other columns are ignored regardless of name, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
