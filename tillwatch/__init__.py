"""Payment-card fraud features, models and reports on Apache Spark."""
