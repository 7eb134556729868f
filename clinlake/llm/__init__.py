"""Operators that prepare text corpora, chats, web archives and vectors for language-model training."""
