"""Compose the operators into the study's pipeline, its persisted tables and their refresh logic."""
