"""DataFrame operations that stay balanced under key skew."""
