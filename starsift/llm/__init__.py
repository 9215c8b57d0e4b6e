"""Operators that turn a corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; vectors have an integer ``vec_id`` and an
``embedding``. Nothing else in the library depends on this subpackage.
"""
