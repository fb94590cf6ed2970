"""Operators that prepare text corpora and embeddings for training language models.

Document operators return the input columns followed by their output columns. An output column replaces any input
column of the same name; all other columns pass through unchanged, regardless of name. An empty input produces
an empty DataFrame with the usual output schema.
"""
