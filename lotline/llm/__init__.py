"""Operators that transform a document table into LLM training data.

The rest of the library does not import this package. See ``corpus`` for the input contract shared by all operators.
"""
