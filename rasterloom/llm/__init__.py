"""Operators that prepare text, pages, chats and vectors for training language models.

Nothing else in the library imports this package.
"""
