"""Preparing text corpora for language-model training: filtering, near-duplicate
removal, decontamination, mixing, sharding, extraction and chat formatting."""
