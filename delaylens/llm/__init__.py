"""Operators for preparing text corpora: filtering, deduplication, decontamination, privacy, chat and mixing."""
