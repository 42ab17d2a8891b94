"""DataFrame -> DataFrame operators: quality rules, deduplication, cleaners,
dimensions, facts, analytics and health reports."""
