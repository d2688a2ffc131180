"""Operators for preparing language-model training text: cleaning, near duplicates, scoring,
personal data, tokens, mixing, sharding and vector search, each over whole DataFrames."""
