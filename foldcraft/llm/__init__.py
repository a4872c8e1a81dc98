"""Operators that turn a raw corpus into training data for language models.

Each module implements one operator, and ``jobs`` applies them to the corpus tables. Nothing else in the library imports
this subpackage.

Unless documented otherwise, an operator preserves all input rows and columns, and its output columns overwrite
input columns of the same name. Empty input produces empty output.
"""
