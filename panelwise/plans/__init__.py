"""The listing warehouse: marts, measures, quality checks and jobs."""
