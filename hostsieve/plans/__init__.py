"""End-to-end batch jobs, from input to stored output. Each is safe to interrupt and rerun."""
