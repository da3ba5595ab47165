"""Operators that prepare text corpora for training language models.

Quality rules, URL filters, removal of repeated passages, licence scans,
document fingerprints, BPE encoding, token counts, source mixing, near-duplicate
removal, sharding, toxicity scores, phrase mining and whitening of embeddings.
Nothing else in the library depends on this package.
"""
