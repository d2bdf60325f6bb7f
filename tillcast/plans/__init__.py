"""Jobs that compose operators with I/O, validation and failure recovery."""
