"""Preparation of training text: filtering, extraction, de-duplication, mixing and packing.

Each module holds one operator that takes DataFrames and column names;
``queries`` applies them to the tables of a folder.
"""
