"""The analyses: lazy DataFrame-to-DataFrame functions."""
