"""Layers, views, reports and the jobs that run them over a data folder or a lake."""
