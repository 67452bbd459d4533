"""Structured Streaming jobs that update tables incrementally as files arrive.

Posts can arrive days late and none may be dropped, so no job sets a watermark. Each job takes a
stream and an output directory, which also holds its checkpoint. Rerunning with the same directory
resumes from the checkpoint without losing or duplicating rows. A job returns its table after
processing all available data or, if ``every`` is set to a trigger interval such as
``"5 minutes"``, runs until it is stopped.
"""
