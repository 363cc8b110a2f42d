"""Whole jobs and the named analyses over a folder of tables."""
