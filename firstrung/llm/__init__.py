"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. An operator that adds a column overwrites any existing
column of that name and leaves the others unchanged. `queries` applies each operator to the tables
in a source directory. Nothing else in the library depends on this package.
"""
