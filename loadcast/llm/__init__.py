"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own method; ``queries`` applies them to
the tables of a corpus folder and ``corpus_pipeline`` (top of the repository)
chains five of them. Nothing outside this subpackage imports it.
"""
