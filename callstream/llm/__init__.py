"""Operators for preparing text corpora for language-model training.

Each module holds one operator (or the parts that several share); ``queries``
applies them to whole tables.
"""
