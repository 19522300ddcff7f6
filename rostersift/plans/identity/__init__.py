"""Entity resolution for people with multiple ids, which deduplication by id cannot detect."""
