"""Jobs that prepare text for training language models.

Each module holds one operator with its own general interface:

* ``spots``          -- document fingerprints from word chains after common words
* ``secrets``        -- credentials in text, told apart by who else holds them
* ``language``       -- language of every word and document by a linear-chain CRF
* ``bit_slices``     -- exact top-k inner products over a bit-sliced index
* ``simhash``        -- near-copies by meeting fingerprints half-way
* ``byte_pairs``     -- byte-level BPE in DuckDB queries, one per partition
* ``packing``        -- fixed-length sequences filled by reciprocal size classes
* ``sentence_spans`` -- repeated runs of sentences, removed after their first place
* ``host_paths``     -- main text of pages by paths that a host's pages agree on
* ``backoff``        -- stupid-backoff language-model scores
* ``suffix_passes``  -- byte strings that an earlier document has, by a radix sort of suffixes
* ``collocations``   -- phrases whose words occur together more often than apart
* ``letter_trie``    -- spelling variants, found in a trie over letter counts
* ``queries``        -- the operators applied to whole tables
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, which then need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
