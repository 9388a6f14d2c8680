"""Operators for preparing language-model training data, each a job over Spark DataFrames."""
