"""Preparing text corpora for language-model training: quality rules, mixing,
archives, token counts, URL rules, packing, language identification, vector
search, near-duplicate classes, removal of repeated passages, toxicity, phrases
and repeated words."""
