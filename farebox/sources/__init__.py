"""Landing of raw files and reading and writing of pipeline tables."""
