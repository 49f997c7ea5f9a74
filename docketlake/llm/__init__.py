"""Operators that prepare a text corpus for training language models.

They cover filtering (``url_filter``, ``toxicity``, ``secret_scan``, ``language_id``),
deduplication (``exact_dedup``, ``jaccard_join``), search (``top_k``) and tokenization
(``byte_bpe``, ``token_counts``, ``packing``). ``queries`` runs each against a directory of tables.
The rest of the library does not depend on this package.
"""
