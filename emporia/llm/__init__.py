"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operator; ``queries`` applies them to a folder of input
tables.
"""
