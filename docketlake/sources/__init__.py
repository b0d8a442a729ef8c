"""File and table readers, and storage for job output."""
