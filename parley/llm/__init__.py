"""Corpus preparation for language-model training: deduplication, language and quality
selection, licence recognition, tokenisation, packing, archive audits and vector search.

Every operator takes and returns DataFrames; ``queries`` applies each one to the tables under a
folder. Documents are rows of (doc_id, text, ...); nothing here is imported by the rest of the
library.
"""
