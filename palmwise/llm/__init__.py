"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages, conversations
or vectors; ``queries`` runs them over whole landed tables.
"""
