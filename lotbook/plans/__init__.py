"""Restartable batch jobs that combine operators and write to the stores."""
