"""Reading landed data and stored tables, and writing the warehouse."""
