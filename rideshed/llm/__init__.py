"""Text corpus preprocessing for language model training.

The operators take a DataFrame with ``doc_id`` and ``text``. Some add columns, overwriting any
with the same name; the others return a report and ignore columns they do not need.
"""

import sys

from pyspark import cloudpickle

# Pickle the per-row helpers by value so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
