"""Preparing large text collections for language-model training.

Each module holds one operator over a table of documents (or embeddings) and
says in its docstring what it returns for NULLs, empty texts, ties and repeats.
"""
