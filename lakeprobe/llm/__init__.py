"""Operators that turn a text corpus into training data for language models.

Each module holds one operator with a general interface; ``jobs`` runs them over the tables of a folder.
"""
