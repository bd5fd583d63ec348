"""Operators that prepare a text corpus for training language models.

They build on the library's joins and scratch tables; nothing else in the library depends on them.
"""
