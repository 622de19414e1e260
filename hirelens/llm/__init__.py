"""Operators that turn a crawled text corpus into training data.

Each module holds one operator: a function from DataFrames to DataFrames whose
work Spark partitions and shuffles. ``queries`` applies the operators to whole
tables with production parameters. Nothing outside this subpackage imports it.
"""
