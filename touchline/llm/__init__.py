"""Text corpus preprocessing for language-model training. Nothing else in the library depends on it.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text
is always treated as an empty string, and text is never truncated.
"""
