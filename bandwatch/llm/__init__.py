"""Operators that prepare text collections for language-model training.

Each module holds one operator with a general interface and the report that
applies it to the tables of one folder. ``corpus_pipeline.py`` at the top of
the repository chains five of them.
"""
