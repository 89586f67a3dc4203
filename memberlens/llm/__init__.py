"""Preparing text corpora for language-model training: filtering, de-duplication, formatting and tokenising."""
