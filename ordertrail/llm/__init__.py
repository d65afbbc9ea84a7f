"""Preparation of language-model training data: cleaning, deduplication,
mixing, scoring, search and packing, each a DataFrame -> DataFrame operator."""
