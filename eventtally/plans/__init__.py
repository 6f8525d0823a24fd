"""Named queries over a folder of input tables and the batch jobs that store their results."""
