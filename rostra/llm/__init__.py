"""Operators that turn a raw text corpus into training data for language models.

Nothing else in rostra imports this subpackage. See ``README.md`` in this directory for an overview.
:mod:`rostra.llm.queries` applies each operator to a folder of tables.
"""
