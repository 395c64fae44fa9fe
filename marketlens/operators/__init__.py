"""DataFrame operators that remain exact and parallel under heavy data skew."""
