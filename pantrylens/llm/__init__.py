"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame operator. :mod:`pantrylens.llm.queries` applies them to whole
tables, and :mod:`pantrylens.llm.stages` chains five of them into a pipeline. Nothing else in the
library depends on this subpackage.
"""
