"""Operators for preparing language-model training text on Spark.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``
and, where needed, ``source`` or ``lang``); ``queries`` applies them to whole
tables.  Nothing outside this package imports it."""
