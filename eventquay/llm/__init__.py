"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Operators
that add columns overwrite existing columns of the same name and preserve the rest. `jobs` applies
each operator to the tables in a data directory.
"""
