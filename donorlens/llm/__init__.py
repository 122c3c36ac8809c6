"""Text corpus preprocessing for language-model training.

``toxicity``         toxicity scoring with a chain of linear classifiers
``exact_dedup``      exact deduplication with stateful streaming
``near_dedup``       near-duplicate detection with similarity sketches, verified on full shingle sets
``embedding_dedup``  exact embedding similarity search with cover trees
``secret_scan``      credential detection with patterns and randomness tests
``pii``              PII pseudonymization with keyed surrogates
``mixing``           source sampling according to hierarchical target weights
``packing``          length bucketing to minimize padding, and batching within a token budget
``sharding``         shard assignment over a weighted hierarchy of regions, racks and shards
``warc``             writing pages to web archives and reading them as a table of chunks
``queries``          entry points for each operator, taking a session and a data directory

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
