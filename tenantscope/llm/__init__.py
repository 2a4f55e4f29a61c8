"""Preparation of text corpora for language-model training.

Each module is one Spark job over a table of texts.  Nothing else in the
library imports this subpackage.
"""
