"""Generic DataFrame operators: joins, reshaping, statistics, roll-ups, checks."""
