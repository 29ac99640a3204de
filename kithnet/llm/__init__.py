"""Text preprocessing for language-model training: cleaning, deduplication, decontamination, scoring and tokenization.

Nothing else in kithnet depends on this package. Its operators take a DataFrame of documents with a `text` column.
Operators that compare documents also require a `doc_id` column.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors need the third-party packages but not kithnet itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
