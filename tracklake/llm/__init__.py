"""Preparation of text corpora for training: cleaning, de-duplication, search and mixing."""
