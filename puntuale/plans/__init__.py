"""Jobs that store results: mart builds and refreshes, ingestion, views, merges, timetable loads."""
