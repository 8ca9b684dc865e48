"""Classifiers that are trained on labelled documents and used to score a full corpus."""
