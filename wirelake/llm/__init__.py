"""Operators for preparing language-model training data: deduplication,
packing, toxicity scoring, text extraction, tokenizing and vector search."""
