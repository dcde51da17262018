"""Full and incremental warehouse builds, from pages through the hand-off, raw, staging, star schema and mart layers."""
