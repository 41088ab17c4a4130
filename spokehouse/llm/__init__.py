"""Operators that prepare text as training data for language models.

Unless documented otherwise, an operator takes documents with a `text` column and returns every
input row, with its results as additional columns. These replace input columns of the same name;
all other columns pass through unchanged and never affect a result. Null text is treated as empty,
and an empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
