"""Preparing text corpora for language-model training: de-duplication, filtering, redaction, mixing and encoding."""
