"""Tests for the training-data operators. All texts, conversations and binary codes are synthetic."""
