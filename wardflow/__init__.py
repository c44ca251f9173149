"""Turn raw intensive-care records into analysis-ready tables with Spark."""
