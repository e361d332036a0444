"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenisation.

The operators require a ``text`` column, plus an integer ``doc_id`` if they compare documents.
Other columns pass through, except that a result column replaces an input column of the same name.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
