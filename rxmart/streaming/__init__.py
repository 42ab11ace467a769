"""Structured Streaming queries that keep tables up to date as files arrive.

Each ``start_`` function returns the running query, which resumes from the checkpoint stored with
the database. By default it processes all available data and then stops; given a trigger
``interval`` such as ``"10 minutes"``, it keeps running.
"""
