"""Text corpus preparation for language model training.

``warc`` and ``captures`` store and reassemble crawls. ``url_filter``, ``repetition``, ``grading``
and ``language`` classify documents. ``simhash``, ``suffix_dedup`` and ``line_dedup`` deduplicate
them. ``curriculum`` and ``packing`` turn the filtered corpus into training sequences. ``lexical``
provides text search and ``top_k`` vector search, from which ``negatives`` mines triplets for
contrastive training. ``queries`` binds these operators to a folder of corpus tables. The rest of
the library does not depend on this package.

All operators take their input column names as arguments and pass other columns through unchanged.
An existing column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
