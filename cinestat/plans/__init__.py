"""Pipelines and jobs; every job takes a session and a folder of catalogue tables."""
