"""Read-only data quality checks for the feed, the warehouse layers and the star schema."""
