"""Operators for preparing large text corpora: deduplication, filtering, extraction and tokenisation."""
