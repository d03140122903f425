"""Operators that prepare text corpora for language-model training: filtering, deduplication,
decontamination, token accounting, packing, and web archive reading and writing."""
