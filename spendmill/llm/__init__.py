"""Operators that turn a table of documents into training data for a language model.

Documents have `doc_id` and `text` columns; some operators also need `source`. Unless documented
otherwise, null text is treated as empty, text is never truncated, other columns are ignored
regardless of their names, and empty input produces empty output.

Nothing else in the library imports this package.
"""
