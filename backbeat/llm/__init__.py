"""Operators that turn crawled pages and texts into language-model training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and a
``run_<name>(spark, root)`` runner that applies it to the tables stored under
``root``.
"""
