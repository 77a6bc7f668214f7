"""Structured Streaming jobs that incrementally maintain stored tables.

No job uses a watermark: late rows update the table and are never dropped, so results do not depend
on arrival order or batch boundaries. Each output directory is tied to the checkpoint that wrote it.
"""
