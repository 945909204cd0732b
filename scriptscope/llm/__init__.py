"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and, where a module
says so, ``lang`` and ``source``) and, at its end, a job ``(spark, folder) -> DataFrame`` that
applies it to the ``documents`` table of a folder. Operators read only the columns they name, so
a table may carry any others.
"""
