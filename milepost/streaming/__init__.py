"""Structured Streaming jobs on the live feed.

Reports can arrive years late and must still be counted, so no job uses a watermark. Results are
independent of micro-batch boundaries and job restarts.
"""
