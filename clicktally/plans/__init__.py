"""Named queries over a folder of tables, and path-to-path batch jobs."""
