"""Operators that prepare text for training language models.

They take DataFrames with the columns listed in their docstrings, usually an integer ``doc_id``
and a ``text``. A *word* is a run of characters other than ASCII whitespace unless an operator
says otherwise. :mod:`tallyhouse.llm.jobs` applies each of them to a folder of tables.

Nothing else in the library depends on this package.
"""
