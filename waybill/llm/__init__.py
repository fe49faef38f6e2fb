"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and encoding.

Operators take DataFrames or columns. Documents have an integer `doc_id` and a `text` column; `queries` applies each
operator to a directory of tables. Nothing else in the library depends on this package.
"""
