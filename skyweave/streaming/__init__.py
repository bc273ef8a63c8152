"""Streaming jobs.

Each job reads one table as a streaming file source. By default, it processes all available files and
returns the stored result. Rerun it with the same ``output_dir`` to process new files incrementally, or pass
``pace=Pace(interval=...)`` to keep it running.
"""
