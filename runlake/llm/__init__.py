"""Preparation of text corpora for language-model training.

Each module holds one operator on a DataFrame of documents (``doc_id``, ``text`` and metadata
columns); ``queries`` applies them to a folder of tables. Nothing else in the library imports
this package.
"""
