"""Sources and sinks: table readers, JSON Lines, landing folders, batch stores
and the SQL catalog."""
