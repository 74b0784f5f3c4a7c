"""Operators that prepare text for training language models.

Each module implements one operator that takes DataFrames and returns a DataFrame. ``queries``
applies them to an input directory, and ``kernels`` contains the NumPy routines they run inside
tasks. Nothing else in the library depends on this package.
"""
