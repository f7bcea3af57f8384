"""Preparation of language-model training text as Spark jobs.

Each module holds one operation on documents, conversations or benchmark
items; ``queries`` applies them to the tables of a data folder.
"""
