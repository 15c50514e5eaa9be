"""Preparing text for language-model training: cleaning, scoring and packing documents.

Each module holds one operator that takes a DataFrame of documents (by default
with columns ``doc_id`` and ``text``) and returns a DataFrame; ``jobs`` applies
the operators to a folder of tables.
"""
