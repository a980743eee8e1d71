"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the stored tables.
"""
