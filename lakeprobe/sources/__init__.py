"""Readers and writers for the lake, lexicon, manifest and report tables."""
