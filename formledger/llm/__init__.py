"""Preparing text corpora for language-model training: extraction, filters, duplicates, mixing, packing.

Each module holds one operator.  Operators take DataFrames with the columns of ``documents``
(``doc_id``, ``text``, ``source``, ``lang``) or ``pages`` (``page_id``, ``url``, ``html``),
read only the columns they name, and ignore any others.
"""
