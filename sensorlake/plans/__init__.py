"""End-to-end jobs.  Each takes the folder of input tables (or explicit paths)
and parameters, and returns the result DataFrame; jobs with outputs (tables,
snapshots, quarantine, deliveries) write them under a run folder in the
session's shared checkpoint directory unless a location is given."""
