"""End-to-end jobs: read, compute, write idempotently."""
