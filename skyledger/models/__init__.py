"""Statistical models of delays and traffic."""
