"""Run individual steps of the warehouse build to inspect how a single rule affects real input.

Each job runs the build's own code up to one step and persists nothing. Row-level rules are reported
as a frequency table: each distinct input, its output and its row count.
"""
