"""I/O for input tables, stored outputs, the rate lake and the rate service."""
