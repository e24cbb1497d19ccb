"""Preparation of text for language-model training: filters, deduplication, token work.

Every operator takes and returns DataFrames and keeps the texts whole. The
modules are independent of the retail jobs of the package.
"""
