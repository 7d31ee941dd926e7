"""Generic DataFrame transformations, independent of the sales star schema."""
