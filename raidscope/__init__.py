"""raidscope: Spark jobs that ingest game-client logs and report on the raids they record.

``functions`` holds column expressions, ``operators`` DataFrame transforms,
``sources`` storage access (tables, listings, numbered lines, the event store),
``plans`` named jobs and ingest runs, and ``streaming`` the streaming jobs.
"""
