"""Text corpus preprocessing for language model training.

* :mod:`~holdbook.llm.html_extraction`: main-content extraction from web pages.
* :mod:`~holdbook.llm.toxicity`: toxicity scoring that is robust to obfuscated insults.
* :mod:`~holdbook.llm.simhash`: near-duplicate document clustering.
* :mod:`~holdbook.llm.repeats`: detection and removal of duplicate passages.
* :mod:`~holdbook.llm.decontamination`: benchmark contamination detection.
* :mod:`~holdbook.llm.divergence`: divergence between the word distributions of sources.
* :mod:`~holdbook.llm.infilling`: fill-in-the-middle (FIM) transformation.
* :mod:`~holdbook.llm.byte_pairs`: byte-level BPE encoding with offsets, and decoding.
* :mod:`~holdbook.llm.token_counts`, :mod:`~holdbook.llm.packing`: token counts, sequence packing.
* :mod:`~holdbook.llm.reply_trees`, :mod:`~holdbook.llm.chat`: conversations with loss masks.
* :mod:`~holdbook.llm.neighbours`: nearest-neighbour vector search.
* :mod:`~holdbook.llm.sharding`: assignment to equal-sized shards.
* :mod:`~holdbook.llm.jobs`: jobs that apply these operators to the tables in a data directory.

The remaining modules contain the models and array utilities these operators run on executors.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
