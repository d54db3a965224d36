"""DataFrame operators: correlation of request stages, ingest steps and de-duplication."""
