"""DataFrame operators that stay exact and evenly distributed under key skew."""
