"""Source and warehouse table I/O."""
