"""Operators that prepare a text corpus for training language models.

The input tables are `documents` (doc_id, text, lang, source), `labels`, `pages` and
`conversations`. Each operator selects only the columns it needs, so extra columns may have any
name, and documents how it handles nulls and duplicate rows. Empty inputs produce empty results.
"""
