"""Writers for buy lists and for tables that are upserted by key."""
