"""Operators that prepare a text corpus for language-model training.

* Cleaning: ``boilerplate``, ``quality_rules``, ``quality_model``, ``licenses``.
* Deduplication: ``near_duplicates``, ``repeated_spans``, ``decontamination``.
* Assembly: ``token_counts``, ``mixing``, ``sharding``.

Every operator returns each input row once, with all of its columns plus the result columns.
A result column overwrites an input column of the same name; no other names are reserved. Filtering
on the results is left to the caller. ``queries`` applies each operator to a directory of tables.
"""
