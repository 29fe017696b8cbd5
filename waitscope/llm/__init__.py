"""Prepare text corpora for LLM training: filtering, deduplication, tokenisation and archiving.

Unless documented otherwise, an operator takes a DataFrame of documents with a ``text`` column and,
if it compares documents, an integer ``doc_id``. Other columns pass through, except that an output
column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
