"""Demand models: encoding, training, evaluation and storage."""
