"""Operations for preparing text corpora: de-duplication, filtering, search, sharding, tokens.

Every operator takes DataFrames and returns a DataFrame keyed by document or vector id. Columns
other than the ones an operator names are ignored, so extra columns never clash. ``jobs`` binds
the operators to the corpus tables with production parameters.
"""
