"""Preparing text for language-model training: deduplication, decontamination,
personal data, licences, language, quality, mixing, archives and token shards.

Each module holds one operator with its own interface; :mod:`queries` applies
them to whole tables.  Nothing else in the library imports this package.
"""
