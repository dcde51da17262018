"""Tables maintained incrementally with Structured Streaming.

None of these streams use a watermark. Loads and edits can arrive weeks late, and every table must converge
to the batch job's result regardless of arrival order, micro-batch boundaries or restarts.
"""
