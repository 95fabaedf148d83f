"""Writers whose output stays consistent when a job is interrupted or rerun."""
