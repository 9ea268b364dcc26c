"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of
their names. Operators named ``keep_*`` and ``drop_*`` preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
