"""Fitting, storing and applying match outcome models."""
