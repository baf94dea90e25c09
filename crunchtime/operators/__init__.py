"""DataFrame operators of the clutch scoring job."""
