"""Operators for preparing language-model training data from the documents, pages and embeddings tables.

Each module holds one operator with a general DataFrame interface and a
``run_*`` function that applies it to a whole table under a folder:

* ``byte_bpe``      -- byte-level BPE encoding and decoding.
* ``warc``          -- web archives written and read back with verified record boundaries.
* ``packing``       -- documents packed into fixed-length training sequences.
* ``simhash``       -- near-duplicate groups by SimHash fingerprints.
* ``language``      -- language identification with error-correcting output codes.
* ``ngram_scores``  -- n-gram language-model scores from a log-frequency Bloom filter.
* ``vector_search`` -- exact top-k inner-product search by histogram selection.
* ``token_files``   -- token ids stored as compressed byte planes.
* ``quality``       -- rejection of robust multivariate outliers.
* ``sharding``      -- rendezvous hashing of records over weighted shards.
* ``personal_data`` -- spans of personal data, confirmed by checksums and nearby words.
* ``conversations`` -- conversations repaired so that their turns alternate.
* ``hard_negatives`` -- hard negatives of embeddings, by slots of scores.

Token ids travel between these modules packed as little-endian unsigned
32-bit integers in a binary column.
"""
