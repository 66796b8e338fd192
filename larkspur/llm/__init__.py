"""Operators for preparing language-model training text.

Token encoding and counts, packing, exact and near-duplicate detection, secret
and licence scans, a quality classifier, nearest-neighbour search and chat
formatting.  ``queries`` applies each to its whole table.  No other part of
the library imports this subpackage.
"""
