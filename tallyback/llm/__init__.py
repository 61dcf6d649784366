"""Training corpus preparation: filtering, deduplication, scrubbing and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the library
depends on this package.
"""
