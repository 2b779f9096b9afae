"""Reading and writing trip, zone and mart tables."""
