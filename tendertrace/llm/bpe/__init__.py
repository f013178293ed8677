"""Byte-pair encoding with a compiled lexicon of frequent words. See `coding` for the Spark jobs."""
