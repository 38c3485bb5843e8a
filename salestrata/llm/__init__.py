"""LLM training data preparation: filtering, deduplication, data mixing and tokenisation.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. All of them treat null
text as empty, split words on ASCII whitespace and never truncate text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
