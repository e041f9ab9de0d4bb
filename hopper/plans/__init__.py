"""Plans over control tables and composite loads."""
