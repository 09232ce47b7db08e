"""Operators for preparing language-model training data from large text tables.

Nothing else in the library imports this package. Each module holds one operator
with its general interface; ``queries`` binds the operators to a folder of tables.
"""
