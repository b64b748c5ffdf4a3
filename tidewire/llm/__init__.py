"""Operators that turn a crawl into language-model training data.

Each module holds one operator and the job that applies it to the tables in a
folder. Nothing else in the library imports this subpackage.
"""
