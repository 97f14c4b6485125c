"""Writers for tables, reject tables and JSON message topics."""
