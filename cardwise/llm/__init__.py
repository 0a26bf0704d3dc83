"""Operators that turn a text corpus into training data.

* ``ngram_join``: documents linked by word n-gram Jaccard similarity;
* ``decontamination``: passages of a benchmark inside documents;
* ``personal_data`` and ``secret_scan``: spans of identifiers and credentials;
* ``repetition`` and ``quality``: rules and a learned model that pick documents;
* ``language``: language identification;
* ``runs``: periodic repetition inside texts;
* ``byte_pairs`` and ``alignment``: byte-level tokens, and how two tokenizers' tokens relate;
* ``token_files``, ``packing`` and ``sharding``: the way to the trainer.

``jobs`` holds one function of ``(spark, folder)`` for each of them over the
``documents`` table.  Operators take DataFrames and column names; other columns
of the input may have any name.
"""
