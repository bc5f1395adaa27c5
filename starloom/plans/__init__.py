"""End-to-end batch jobs: each takes input paths and parameters, writes its outputs and returns its result."""
