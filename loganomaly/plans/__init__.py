"""Jobs over a folder of project tables.

Each public function takes ``(spark, tables_dir)`` plus optional parameters,
reads the tables it needs from that folder, and returns a DataFrame. Jobs
that write stores do so under a fresh folder in the shared work area (or a
given root) and return what they wrote, read back.
"""
