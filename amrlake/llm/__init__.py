"""Operators that prepare web-scale text for training language models.

Each module holds one operator with its own general interface; :mod:`amrlake.llm.queries`
applies them to the stored tables.  Nothing else in the package imports this subpackage.
"""
