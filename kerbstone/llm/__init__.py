"""Operators that turn a web crawl into a training corpus for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``
columns. The rest of the library does not depend on this package.
"""
