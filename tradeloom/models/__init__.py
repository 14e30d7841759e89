"""Models trained on the shop's historical data. Training and inference run in Spark on the full dataset."""
