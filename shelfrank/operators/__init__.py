"""DataFrame operators: cleaning, splitting, skew handling, encoding, scoring, ALS and WARP."""
