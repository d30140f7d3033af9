"""Prepare a text corpus for training language models.

The operators take ``documents``, a DataFrame with an integer ``doc_id`` and a string ``text``.
Null text is always treated as empty. Nothing else in the library imports this package.

=================== =========================================================================
``repeats``         removes long duplicate substrings using suffix arrays
``quality``         trains a quality classifier on labelled documents
``decontamination`` detects verbatim or paraphrased benchmark items
``packing``         packs the tokenized corpus into fixed-length sequences
``fingerprints``    computes a compact MinHash fingerprint for each text
``sharding``        partitions documents into shards under a byte limit
``personal_data``   detects and masks PII such as addresses, numbers and other identifiers
``near_duplicates`` clusters near-duplicate documents
``derivatives``     extracts metadata and plain-text records from crawled responses
``language_model``  scores texts with a language model trained on the corpus
=================== =========================================================================
"""
