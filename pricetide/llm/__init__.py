"""Corpus preparation for language-model training: deduplication, filters,
decontamination, mixing, token counts and packed token sequences.

Every operator takes and returns DataFrames; ``queries`` applies each one to
a folder of tables. Nothing else in the library imports this package.
"""
