"""LLM training data preparation: text extraction, filtering, deduplication, tokenization and sharding.

Nothing else in the library imports this package. Its operators follow three conventions:

- Column names are parameters, and other input columns are ignored or passed through. An output column overwrites
  any existing column with the same name.
- Empty input produces an empty result with the usual schema.
- Results are deterministic and independent of row order and partitioning, so retried tasks produce the same output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
