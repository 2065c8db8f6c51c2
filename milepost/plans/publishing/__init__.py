"""Stage 4: publishing data and model summaries for the dashboard."""
