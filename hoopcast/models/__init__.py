"""Distributed training and scoring of win-probability models."""
