"""Operators that prepare text and vectors for training language models.

Each module holds one operator over any DataFrame; ``queries`` applies them to
the ``documents``, ``embeddings`` and ``pages`` tables of a folder.
"""
