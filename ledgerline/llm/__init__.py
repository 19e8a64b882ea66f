"""Corpus preparation for language-model training: cleaning, deduplication, mixing,
scoring and tokenisation of document tables, plus search over vectors and web captures.

Every operator takes and returns Spark DataFrames. Steps that SQL cannot express run as
Arrow batches inside Spark tasks; intermediate tables are written under the session's
shared work folder, so a lost executor costs only its own tasks.
"""
