"""Preparing text for language-model training: extraction, de-duplication, filtering and packing.

Each module holds one operation as a function from DataFrame to DataFrame, with its own
general interface.  ``jobs`` applies them to a folder of tables with production settings.
"""
