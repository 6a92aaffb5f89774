"""Chat model interface, with hosted and recorded implementations."""
