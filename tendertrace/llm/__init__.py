"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator returns its input rows with columns added. Output
columns replace input columns of the same name, and all others pass through. Null text is
treated as empty, texts are never truncated, duplicate rows get the same result, and empty
input produces empty output.
"""
