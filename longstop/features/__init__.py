"""Feature tables and summaries built from the stored deliveries and matches."""
