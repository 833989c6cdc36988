"""Composed jobs: silver and gold builders, daily runs and the registered jobs."""
