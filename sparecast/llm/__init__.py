"""Text corpus preparation for language-model training: filtering, deduplication, redaction, mixing and packing.

Documents have an integer ``doc_id`` and a ``text`` column. A word is a run of characters other than space and
U+0009 to U+000D. Nothing else in the library depends on this package.
"""
