"""Analytics on the activity table: training, community, locations and approximate aggregates."""
