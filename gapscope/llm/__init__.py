"""Operators that prepare large text collections for language-model training.

Each module holds one operator, its general interface, and a job that applies
it to a folder of landed tables.
"""
