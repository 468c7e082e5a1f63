"""Industrial event ingestion, rollups, plant graph and machine analytics on Apache Spark."""
