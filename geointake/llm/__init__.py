"""Operators that prepare web documents, chats and vectors as training data."""
