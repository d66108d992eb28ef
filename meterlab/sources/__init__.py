"""External data formats: input tables, CSV deliveries, JSON requests and prediction exports."""
