"""End-to-end batch jobs that read and write directories. Each also returns its published data."""
