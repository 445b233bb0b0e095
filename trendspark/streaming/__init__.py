"""Tables updated incrementally by Structured Streaming as model output and snapshots arrive.

Files can arrive days late and must still be processed, so these jobs use no watermarks and do not depend on
arrival order.
"""
