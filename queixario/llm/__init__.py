"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes `docs`: a DataFrame with an integer `doc_id`, a string
`text` and any other columns. Words are delimited by ASCII whitespace. Nothing in
the rest of the library depends on this subpackage.
"""
