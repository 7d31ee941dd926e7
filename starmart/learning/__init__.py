"""Statistical models of demand, shipping and the catalog, fitted with Spark SQL and MLlib."""
