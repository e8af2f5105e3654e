"""Ordered and versioned operators: runs, fold, running score, merges, quality, sketches."""
