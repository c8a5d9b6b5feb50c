"""Writers: the day-partitioned history store and the JSON export."""
