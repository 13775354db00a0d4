"""Sample job for a polled JSON feed that lists the people aboard spacecraft."""
