"""Input tables, enrolment sheet repair, stored tables and writers."""
