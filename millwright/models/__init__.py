"""Statistical and ML models of machine behaviour."""
