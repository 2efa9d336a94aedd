"""Text preprocessing for language models. Nothing else in the library depends on this package.

Row-wise operators add columns to the input, replacing existing columns with the same name.
Operators that compare rows return one row per id and ignore columns they do not reference.
"""
