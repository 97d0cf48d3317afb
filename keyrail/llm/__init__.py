"""Operators for preparing language-model training text.

Every operator takes DataFrames and returns DataFrames or Columns. The stored
documents table has the columns ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``; operators read only the columns they name, so extra columns, also
ones named like an operator's results, do no harm.
"""
