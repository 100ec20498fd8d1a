"""Operators that clean, score, de-duplicate and encode text corpora for model training."""
