"""Sentiment models, either trained on Spark or supplied by the caller."""
