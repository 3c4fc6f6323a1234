"""Preparation of text collections for language-model training: archives, language,
scoring, fingerprints, near duplicates, quality, personal data, benchmark leaks and tokens.

Every operator takes DataFrames and returns a DataFrame; ``climaid/llm/queries.py`` applies
each with production settings to the tables of a data folder.
"""
