"""Statistical models of margins and compliance outcomes, trained and applied on Spark."""
