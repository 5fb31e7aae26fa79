"""Operators for preparing text corpora, each usable on any DataFrame."""
