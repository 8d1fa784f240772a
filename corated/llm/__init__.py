"""Prepare a text corpus for training a language model: clean, deduplicate, filter and mix it.

Nothing else in the library depends on this subpackage.
"""
