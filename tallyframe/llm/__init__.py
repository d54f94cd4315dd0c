"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents (or of web captures,
or of conversations); ``queries`` applies them with production settings to a
folder of tables. Nothing else in the library imports this package.
"""
