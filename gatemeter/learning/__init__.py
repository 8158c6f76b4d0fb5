"""Machine learning models and optimisers, fitted with Spark aggregations or MLlib."""
