"""Batch reports over coin history, built from the operators."""
