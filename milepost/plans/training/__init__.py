"""Stage 3: tuning, comparing and applying accident severity models."""
