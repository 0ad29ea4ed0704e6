"""File I/O for the raw folder, stored tables, exports and scratch space."""
