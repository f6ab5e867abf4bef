"""DataFrame -> DataFrame operators of the reliability workload.

Operators never touch storage and never collect fact rows; dates and lines are
columns, so one plan covers every date and line at once.
"""
