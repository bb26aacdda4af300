"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface; ``tables``
applies them to the tables ``documents``, ``pages``, ``embeddings`` and
``labels``. Nothing outside this package depends on it.
"""
