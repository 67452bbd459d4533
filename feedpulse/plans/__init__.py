"""Report transformations: functions that take DataFrames and return one, without publishing it."""
