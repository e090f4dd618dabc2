"""Prepare text corpora for language-model training: extraction, cleaning, deduplication, encoding and archiving.

Document operators read the ``doc_id`` and ``text`` columns; web page operators read ``page_id``, ``url`` and
``html``. Unless documented otherwise, an operator returns one row per input row, adds its output columns and passes
the rest through. An output column overwrites an input column of the same name. Ids may be null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
