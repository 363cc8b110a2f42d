"""Raw schemas, JSON Lines readers, delivered feed files."""
