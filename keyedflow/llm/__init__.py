"""Preparing documents for language-model training: toxicity, near duplicates, benchmark leaks,
personal data, source mixing, quality, token counts, rules, licenses and repeated passages.

Each module holds one operator on a DataFrame of documents and a job that applies it to the
``documents`` table of a data folder.  Nothing outside this package imports it.
"""
