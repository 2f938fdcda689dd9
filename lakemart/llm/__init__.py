"""Operators that turn raw pages, documents and conversations into training data for language models.

All operators handle edge cases consistently:

- Null text is treated as an empty string, and empty input produces empty output. Text is never truncated.
- Other columns pass through unchanged, unless an output column with the same name overwrites them.
- Row-level operators return a result for every row, regardless of its id and including duplicates.
- Cross-document operators first deduplicate rows by id (see ``tables.deduplicate_documents``). Rows with a null id
  are excluded from comparison and pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
