"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes streaming DataFrames and a warehouse and returns writers to pass to
`runner.start`. Progress is persisted in the warehouse, so a job resumes where it stopped.
"""
