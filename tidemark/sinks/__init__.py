"""Sinks: run-scoped staging areas, quarantines and catalog target tables."""
