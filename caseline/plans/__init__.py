"""Batch jobs: loads, forecast, extracts and the pipeline that orchestrates them."""
