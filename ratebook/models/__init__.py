"""Statistical models over rates and charges."""
