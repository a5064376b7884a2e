"""Operators that prepare text corpora for language-model training.

Every operator is a function on DataFrames with parameters of its own;
`firescope.llm.jobs` applies each one to the delivered tables.
"""
