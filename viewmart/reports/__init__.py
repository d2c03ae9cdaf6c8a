"""Analytics reports on e-commerce clickstream data."""
