"""Text preprocessing for language model training: filtering, deduplication, formatting and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` unless documented otherwise. Those named ``with_...``
add columns to every row, overwriting input columns with the same names. The others return only their
documented columns and ignore extra input columns. Empty input produces empty output.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize functions with their tasks, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
