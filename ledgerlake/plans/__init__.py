"""End-to-end plans: the named queries over a folder of tables, and the jobs."""
