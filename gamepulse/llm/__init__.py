"""Preparing text corpora for language-model training: counting tokens, telling languages apart, removing
repeated, leaked and low-quality text, encoding, chat rendering and placing documents in shards."""
