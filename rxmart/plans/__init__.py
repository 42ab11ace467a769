"""Refresh pipelines that build and write entire layers."""
