"""Output sinks: catalog tables, versioned directories and shared scratch space.

Every write goes to a new directory and becomes visible only once it is complete, so a failed run
leaves the previous output intact and no job deletes files written by an earlier run.
"""
