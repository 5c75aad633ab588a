"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over a DataFrame; `queries` applies them
to the tables of a folder. Nothing else in windtally imports this package.

    shards            reproducible shuffle into shards by a permutation of row numbers
    fingerprints      document fingerprints from context-free word anchors
    personal_data     personal-data spans: patterns, checksums and context
    chat_format       conversations as one training text with a loss mask
    url_rules         allow and block rules for hosts and paths
    near_duplicates   groups of near-identical documents by MinHash
    components        connected components of a table of links
    decontamination   benchmark passages inside documents
    byte_bpe          byte-level BPE encoding and decoding
    repeated_bytes    passages that occur earlier in the corpus
    token_counts      lengths in tokens, by a tokenizer file
    hard_negatives    rows of another label that are nearly as alike as the positives
    whitening         uncorrelated components of embeddings
    toxicity          toxic spans and document scores by a conditional random field
    arrays, textbytes, vectors  helpers for array columns, UTF-8 batches and vector columns
"""
