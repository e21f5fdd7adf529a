"""Prepare a text corpus for LLM training: scanning, filtering, deduplication, mixing, tokenization and sharding.

A corpus is a table with ``doc_id`` and ``text`` columns. Every operator processes whole documents, treats null
text as an empty string, and returns an empty result for an empty table. Other columns may have any name: operators
either ignore them or pass them through, and an added column replaces any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
