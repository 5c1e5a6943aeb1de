"""Preparation of text corpora for language-model training: sharding, token
counts, decontamination, language spans, neighbour search, near-duplicate
removal, packing, archive fixity and quality scoring.

Nothing else in the library imports this subpackage.
"""
