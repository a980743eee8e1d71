"""Continuous jobs over arriving rides and export lines."""
