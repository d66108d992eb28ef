"""Text corpus preprocessing for language model training: scanning, deduplication, scoring, mixing and encoding.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Nothing else in the library
depends on this package. See README.md in this directory for an overview of the operators.
"""
