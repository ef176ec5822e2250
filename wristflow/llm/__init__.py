"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer
``vec_id`` and an ``embedding``. Other columns do not affect results. Output columns overwrite
existing columns of the same name. Nothing else in the library depends on this package.
"""
