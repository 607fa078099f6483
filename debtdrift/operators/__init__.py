"""DataFrame transformations that build the ranking, reports and quality checks from documents."""
