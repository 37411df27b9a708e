"""Operators that prepare text for training language models: search, deduplication, tokens, scores."""
