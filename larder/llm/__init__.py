"""Operators that turn a text corpus into training data: filtering, deduplication, mixing, packing and storage.

A *word* is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
