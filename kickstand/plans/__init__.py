"""Idempotent, resumable batch jobs that load data and keep stored tables up to date."""
