"""Operators for building text corpora: web archives, token tables, language
identification, filtering, deduplication, decontamination and packing.

Every operator takes DataFrames and returns DataFrames. Texts are read whole;
a null text counts as an empty one unless the operator says otherwise.
"""
