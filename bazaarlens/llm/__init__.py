"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any other columns): encoding to token files, piece encoding, ranked
search, secret detection, source mixing, quality rules, a quality classifier,
pseudonyms for personal data, near-duplicate detection and token counts.
"""
