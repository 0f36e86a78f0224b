"""Statistical and machine learning models built on the two star schemas."""
