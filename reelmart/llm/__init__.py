"""Operators that turn a text corpus into training data for a language model. README.md in this folder lists them.

Nothing else in the library depends on this package.

Operators that add columns preserve every input row and column. An input column with the same name as an output
column is overwritten; temporary columns never collide with input columns.
"""
