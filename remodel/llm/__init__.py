"""Operators that prepare text and embedding collections for model training.

Each module holds one operator and the ready-made jobs over an export folder.
"""
