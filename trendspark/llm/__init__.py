"""Prepare a text corpus for training a language model.

* Filtering: ``quality``, ``decontamination``, ``secret_scan``, ``licenses``.
* Deduplication and similarity: ``simhash``, ``repeats``, ``spelling``.
* Search: ``topk``, ``search``.
* Formats: ``chat``, ``bpe``, ``token_files``, ``warc``.
* ``queries`` applies these to a folder of tables, and ``queries_sql`` provides SQL equivalents of some queries.

A document table has ``doc_id`` and ``text`` columns. In all modules, null text is treated as empty, IDs may be null or
duplicated, and other columns may have any name. Nothing else in the library imports this package.
"""
