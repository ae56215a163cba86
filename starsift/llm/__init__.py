"""Operators that turn a raw text corpus into training data for language models.

Each module contains one operator or a shared helper; :mod:`starsift.llm.jobs` applies them to a
data directory. Nothing else in the library depends on this package.
"""
