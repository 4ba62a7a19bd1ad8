"""Network analysis of the timetable: stop patterns, stop connectivity and journeys from the hub."""
