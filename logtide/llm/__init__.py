"""Operators that prepare large text collections for training language models.

Each module is one operator with its own general interface.  ``queries`` holds
ready-made queries ``f(spark, tables_dir)`` over a folder of tables.
"""
