"""Supervised and unsupervised text models for cases that rules cannot cover."""
