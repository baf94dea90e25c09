"""Operators for preparing text corpora: near-duplicates, quality, toxicity,
personal data, secrets, URL lists, token counts and codecs, benchmark
decontamination and exact vector search.

Each module holds one operator with a general interface over DataFrames;
`jobs` applies them to the tables of a folder.
"""
