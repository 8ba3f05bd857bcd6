"""Definitions, persistence and scoring for fitted risk models."""
