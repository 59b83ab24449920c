"""Operators that prepare documents, web pages and chats as language-model training data.

Every operator takes DataFrames, reads only the columns it names (other
columns never clash with its own) and returns one row per input row or per
made piece, so results join back by key.
"""
