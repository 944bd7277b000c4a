"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Input columns are preserved and output columns are added. An output column replaces any input
  column with the same name.
- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Intermediate tables are written to the cluster's checkpoint directory to survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
