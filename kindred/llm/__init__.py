"""Prepare text corpora for language-model training: filter, deduplicate, mix and shard.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. When an operator returns its
input columns, any columns it adds overwrite those of the same name, and all others are preserved.
"""
