"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and the job that applies it to a
``documents`` table (``doc_id, text, lang, source, n_chars``). Words are runs of characters
other than ASCII white space throughout.
"""
