"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with a general interface, and one job of the form
``job(spark, folder)`` that applies it to a whole table. Nothing outside this package
imports it.
"""
