"""Preparing training text at scale: tokens, duplicates, filters, archives, packing.

Every operator takes and returns DataFrames; ``swingtake.llm.jobs`` applies
them with production settings to the tables of a data folder.
"""
